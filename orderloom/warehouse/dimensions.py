"""Upsert the craftsman, product and customer dimensions. Attributes are overwritten, not versioned (SCD Type 1)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.rows import (
    all_of,
    exprs,
    comma_separated,
    all_not_null,
    null_column_names,
)
from orderloom.operators.joins import JoinType, Lookup, join, look_up
from orderloom.operators.numbering import with_new_ids
from orderloom.schemas import (
    ACTION,
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    NULL_COLUMNS,
    ORDER_ID,
    STAGING,
    Table,
    declare_table,
    with_audit_columns,
)
from orderloom.storage.store import Quarantine, Draft


@dataclass(frozen=True)
class Dimension:
    """A dimension table, the natural key that identifies a row across sources, and the attributes a merge overwrites."""

    entity: str
    table: Table
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    # Key columns compared with null-safe equality. A null in any other key column makes the key invalid.
    optional_key: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def required_key(self) -> list[str]:
        return [column for column in self.key if column not in self.optional_key]

    @property
    def has_key(self) -> str:
        return all_not_null(self.required_key)

    @property
    def staged_columns(self) -> list[str]:
        """The staging columns required to merge this dimension."""
        return [*self.key, *self.attributes, "order_created_date", "order_id"]

    @property
    def candidates_table(self) -> Table:
        fields = (
            STAGING.schema[column]
            for column in self.staged_columns
            if column != "order_id"
        )
        return declare_table(f"{self.table.name}_candidates", *fields)

    @property
    def skipped_table(self) -> Table:
        return declare_table(
            f"{self.table.name}_skipped",
            ORDER_ID,
            *self.candidates_table.schema,
            NULL_COLUMNS,
        )

    @property
    def merged_table(self) -> Table:
        return with_audit_columns(self.table, ACTION)

    def by_key(self, lookup_df: DataFrame, how: JoinType = "inner") -> Lookup:
        return Lookup(lookup_df, self.key, how, self.optional_key)


CRAFTSMAN = Dimension(
    "craftsman",
    D_CRAFTSMAN,
    ("craftsman_name", "craftsman_email"),
    ("craftsman_address", "craftsman_birthday"),
)
PRODUCT = Dimension(
    "product",
    D_PRODUCT,
    ("product_name", "product_description", "product_price"),
    ("product_type",),
    optional_key=("product_description",),
)
CUSTOMER = Dimension(
    "customer",
    D_CUSTOMER,
    ("customer_name", "customer_email"),
    ("customer_address", "customer_birthday"),
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)


def get_embedded_dimensions(table: Table) -> list[Dimension]:
    """Return the dimensions whose natural key columns are all present in the table."""
    return [
        dimension
        for dimension in DIMENSIONS
        if set(dimension.key) <= set(table.columns)
    ]


def load_dimension(
    draft: Draft,
    orders: DataFrame,
    target: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
    max_id: Column,
) -> None:
    """Write the dimension's candidates, quarantine those with an invalid key, then write the merged dimension."""
    quarantine = Quarantine(dimension.skipped_table, f"NOT {dimension.has_key}")
    draft.replace(
        dimension.candidates_table, extract_candidates(orders, dimension), quarantine
    )
    candidates = get_latest_candidates(
        draft.read(dimension.candidates_table), dimension
    )
    draft.replace(
        dimension.merged_table,
        merge_dimension(target, candidates, dimension, batch_time, max_id),
    )


def extract_candidates(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct key and attribute combinations in the orders, each with its latest order date.

    Rows with an invalid key retain `order_id` for traceability and list the missing key columns in `null_columns`.
    """
    group_columns = exprs(
        *dimension.key,
        *dimension.attributes,
        f"if({dimension.has_key}, NULL, order_id) AS order_id",
    )
    candidates = orders.groupBy(*group_columns).agg(
        F.expr("max(order_created_date) AS order_created_date")
    )
    return candidates.selectExpr(
        "*", f"{null_column_names(dimension.required_key)} AS null_columns"
    )


def get_latest_candidates(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key, with the attributes from its latest order.

    Ties are broken by the greatest attribute values, with nulls lowest. As a max aggregation, this gives
    the same result for orders as for the output of `extract_candidates`, and also works on streams.
    """
    latest_expr = F.expr(
        f"max(struct(order_created_date, {comma_separated(dimension.attributes)})) AS latest"
    )
    candidates = df.filter(dimension.has_key).groupBy(*dimension.key).agg(latest_expr)
    return candidates.selectExpr(
        *dimension.key, *(f"latest.{column}" for column in dimension.attributes)
    )


def get_surviving_ids(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to its surrogate key, taking the smallest if earlier loads created duplicates."""
    grouped = dimension_df.filter(dimension.has_key).groupBy(*dimension.key)
    return grouped.agg(F.expr(f"min({dimension.id}) AS {dimension.id}"))


def find_new_candidates(
    candidates: DataFrame, target: DataFrame, dimension: Dimension
) -> DataFrame:
    return join(
        candidates,
        dimension.by_key(target.select(*dimension.key).distinct(), "left_anti"),
    )


def merge_dimension(
    target: DataFrame,
    candidates: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
    max_id: Column,
) -> DataFrame:
    """Upsert the output of `get_latest_candidates` into the dimension, adding an `action` to each row.

    Only inserted or changed rows get the batch time, so that the mart treats only those as new.
    `candidates` is read twice. New rows get sequential ids after `max_id`, ordered by natural key.
    """
    source = candidates.selectExpr(
        *dimension.key, f"struct({comma_separated(dimension.attributes)}) AS offer"
    )
    attributes_match = all_of(
        f"{column} <=> offer.{column}" for column in dimension.attributes
    )
    has_changed = f"offer IS NOT NULL AND NOT {attributes_match}"
    existing = look_up(
        target, dimension.by_key(source, "left"), spread_by=[dimension.id]
    ).selectExpr(
        dimension.id,
        *dimension.key,
        *(
            f"if(offer IS NULL, {column}, offer.{column}) AS {column}"
            for column in dimension.attributes
        ),
        f"if({has_changed}, {timestamp_literal(batch_time)}, load_dttm) AS load_dttm",
        f"if({has_changed}, 'updated', 'kept') AS action",
    )

    inserts = with_new_ids(
        find_new_candidates(candidates, target, dimension),
        dimension.id,
        max_id,
        dimension.key,
    )
    return existing.unionByName(
        inserts.selectExpr(
            "*", f"{timestamp_literal(batch_time)} AS load_dttm", "'inserted' AS action"
        )
    )
