"""Unpivot craftsmen, products and customers into one DataFrame to process all three in a single scan of the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs, stack_expr
from orderloom.warehouse.dimensions import DIMENSIONS, Dimension

# Dimension column names without the entity prefix. Columns that don't apply to a dimension are null in its rows.
ENTITY_KEY = ("name", "email", "description", "price")
ENTITY_ATTRIBUTES = ("address", "birthday", "type")


def unpivot_entities(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each row into one row per entity present, with `entity`, `has_key`, `id`, key and attribute columns."""
    entity_columns = ("id", *ENTITY_KEY, *ENTITY_ATTRIBUTES)

    def build_entity_exprs(dimension: Dimension) -> list[str]:
        prefixed_columns = (f"{dimension.entity}_{name}" for name in entity_columns)
        return [
            f"'{dimension.entity}'",
            dimension.has_key,
            *(name if name in df.columns else "NULL" for name in prefixed_columns),
        ]

    present_dimensions = [
        dimension for dimension in DIMENSIONS if dimension.key[0] in df.columns
    ]
    return df.selectExpr(
        *passthrough_columns,
        stack_expr(
            map(build_entity_exprs, present_dimensions),
            ["entity", "has_key", *entity_columns],
        ),
    )


def aggregate_variants(orders: DataFrame, agg_expr: str) -> DataFrame:
    """Aggregate orders by `dimension`, natural key and attributes, excluding invalid keys."""
    group_columns = exprs("entity AS dimension", *ENTITY_KEY, *ENTITY_ATTRIBUTES)
    return (
        unpivot_entities(orders, "order_created_date")
        .filter("has_key")
        .groupBy(*group_columns)
        .agg(F.expr(agg_expr))
    )
