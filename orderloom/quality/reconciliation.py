"""Reconciliation and row-level lineage between the sources and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ORDER_MONTH, period_of
from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs, alias_exprs, row_fingerprint
from orderloom.mart.orders import get_dated_orders
from orderloom.operators.joins import Lookup, look_up, union_all, union_labelled
from orderloom.quality.staging_checks import (
    SOURCE_FLAG_COLUMNS,
    SOURCE_FLAG_EXPRESSIONS,
)
from orderloom.schemas import F_ORDER, TOTAL
from orderloom.sources.staging import IS_REJECTED, project_with_fingerprint
from orderloom.sources.tables import Tables
from orderloom.warehouse.dimensions import DIMENSIONS, PRODUCT
from orderloom.warehouse.entities import ENTITY_KEY, unpivot_entities
from orderloom.warehouse.facts import FACT_KEY
from orderloom.warehouse.repair import map_all_duplicate_ids, repoint_facts


def reconcile_monthly_totals(
    source_rows: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare monthly order counts and amounts. Each gap is the source total minus the warehouse total."""
    orders_by_side = {
        "source": project_with_fingerprint(
            source_rows.filter(f"NOT {IS_REJECTED}"),
            ["order_created_date", "product_price"],
        ).distinct(),
        "warehouse": get_dated_orders(facts, products, "left"),
    }
    orders = union_labelled(
        "side",
        {
            side: df.selectExpr(f"{ORDER_MONTH} AS month", "product_price")
            for side, df in orders_by_side.items()
        },
    )
    monthly_totals = orders.groupBy("month").agg(
        *exprs(
            *(f"count_if(side = '{side}') AS {side}_orders" for side in orders_by_side)
        ),
        *exprs(
            *(
                sum_or_zero(f"if(side = '{side}', product_price, NULL)")
                + f" AS {side}_amount"
                for side in orders_by_side
            )
        ),
    )
    return monthly_totals.selectExpr(
        f"{period_of('month')} AS report_period",
        "source_orders",
        "warehouse_orders",
        "source_orders - warehouse_orders AS order_gap",
        "source_amount",
        "warehouse_amount",
        f"CAST(source_amount - warehouse_amount AS {TOTAL.simpleString()}) AS amount_gap",
    )


def find_facts_missing_at_source(
    source_rows: DataFrame, warehouse: Tables
) -> DataFrame:
    """Return facts that no longer match any source order on craftsman, product, customer and order date.

    Natural keys are compared by fingerprint to avoid shuffling their string columns on either side.
    """
    key_fingerprints, lookups = {}, []
    for dimension in DIMENSIONS:
        key_fingerprint = row_fingerprint(dimension.key, dimension.entity)
        extra_columns = ["product_price"] if dimension is PRODUCT else []
        dimension_rows = warehouse.read(dimension.table).selectExpr(
            dimension.id, *extra_columns, *alias_exprs(key_fingerprint)
        )
        lookups.append(Lookup(dimension_rows, [dimension.id]))
        key_fingerprints |= key_fingerprint
    order_fingerprint = row_fingerprint(
        [*key_fingerprints, "order_created_date"], "order"
    )

    output_columns = [*F_ORDER.columns, "product_price"]
    facts = look_up(
        warehouse.read(F_ORDER), *lookups, spread_by=["order_id"]
    ).selectExpr(*output_columns, *alias_exprs(order_fingerprint))
    source_keys = (
        source_rows.selectExpr("order_created_date", *alias_exprs(key_fingerprints))
        .selectExpr(*alias_exprs(order_fingerprint))
        .distinct()
    )
    anti_join = Lookup(source_keys, list(order_fingerprint), "left_anti")
    return look_up(
        facts, anti_join, spread_by=["order_id"], compute_once=True
    ).selectExpr(*output_columns)


def surplus_facts(incoming: DataFrame, warehouse: Tables) -> DataFrame:
    """Return incoming fact keys with more stored than incoming rows, after remapping duplicate dimension IDs."""
    stored_facts = repoint_facts(
        warehouse.read(F_ORDER), map_all_duplicate_ids(warehouse)
    ).select(*FACT_KEY, "order_id")
    combined = stored_facts.unionByName(
        incoming.select(*FACT_KEY), allowMissingColumns=True
    )
    count_exprs = exprs(
        "min(order_id) AS first_order_id",
        "count_if(order_id IS NULL) AS source_orders",
        "count(order_id) - count_if(order_id IS NULL) AS surplus_facts",
    )
    surplus_keys = (
        combined.groupBy(*FACT_KEY)
        .agg(*count_exprs)
        .filter("source_orders > 0 AND surplus_facts > 0")
    )
    price_lookup = Lookup(
        warehouse.read(PRODUCT.table).select("product_id", "product_price"),
        ["product_id"],
    )
    amount_expr = f"CAST(surplus_facts * product_price AS {TOTAL.simpleString()}) AS surplus_amount"
    return look_up(
        surplus_keys, price_lookup, spread_by=["first_order_id"], compute_once=True
    ).selectExpr(*surplus_keys.columns, amount_expr)


def count_key_overlap(source_rows: DataFrame, warehouse: Tables) -> DataFrame:
    """Count natural keys by the combination of sources and warehouse that contains them."""
    entity_dfs = [
        unpivot_entities(source_rows, "source"),
        _read_stored_entities(warehouse).selectExpr("*", "'warehouse' AS source"),
    ]
    key_presence = (
        union_all(entity_dfs)
        .filter("has_key")
        .groupBy(*exprs("entity", *ENTITY_KEY))
        .agg(
            *exprs(
                *SOURCE_FLAG_EXPRESSIONS,
                "bool_or(source = 'warehouse') AS in_warehouse",
            )
        )
    )
    return key_presence.groupBy(
        *exprs("entity", *SOURCE_FLAG_COLUMNS, "in_warehouse")
    ).agg(F.expr("count(*) AS key_count"))


def build_id_crosswalk(source_rows: DataFrame, warehouse: Tables) -> DataFrame:
    """Map source IDs to warehouse IDs. `warehouse_id` is null if the natural key is not in the warehouse."""
    join_keys = ["entity", *ENTITY_KEY]
    source_ids = (
        unpivot_entities(source_rows, "source")
        .filter("id IS NOT NULL")
        .selectExpr("source", "id AS source_id", *join_keys)
    )
    warehouse_ids = (
        _read_stored_entities(warehouse)
        .filter("has_key")
        .groupBy(*exprs(*join_keys))
        .agg(F.expr("min(id) AS warehouse_id"))
    )
    id_lookup = Lookup(warehouse_ids, join_keys, "left", null_safe=ENTITY_KEY)
    matched = look_up(
        source_ids.distinct(), id_lookup, spread_by=["source_id"], compute_once=True
    )
    return matched.selectExpr(
        "source", "entity", "source_id", "warehouse_id"
    ).distinct()


def _read_stored_entities(warehouse: Tables) -> DataFrame:
    return union_all(
        [unpivot_entities(warehouse.read(dimension.table)) for dimension in DIMENSIONS]
    )
