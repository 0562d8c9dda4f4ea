"""Data quality checks on the warehouse tables, in place of the constraints that a database would enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ORDER_MONTH, period_of, utc_date
from orderloom.functions.rows import exprs, comma_separated
from orderloom.functions.status import NORMALIZED_STATUS, IS_KNOWN, IS_OPEN
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.skew import materialize_if_large
from orderloom.warehouse.dimensions import Dimension

# Rules that detect invalid or inconsistent values within an order, each of which would distort the mart.
ANOMALIES = {
    "undated": "order_created_date IS NULL",
    "completed_before_created": "order_completion_date < order_created_date",
    "done_without_date": "order_status = 'done' AND order_completion_date IS NULL",
    "open_with_date": f"{IS_OPEN} AND order_completion_date IS NOT NULL",
    "unknown_status": f"NOT {IS_KNOWN}",
    "bad_price": "has_bad_price",
}


def compute_status_histogram(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("order_status").agg(F.expr("count(*) AS order_count"))
    return counts.selectExpr(
        "order_status",
        f"{NORMALIZED_STATUS} AS clean_status",
        "order_count",
        f"{IS_KNOWN} AS is_known",
    )


def check_dimension_integrity(
    facts: DataFrame, dimension_rows: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row counting a dimension's null and duplicate natural keys, unreferenced rows and orphan facts."""
    key_counts = dimension_rows.groupBy(*dimension.key).agg(
        F.expr("count(*) AS copies")
    )
    reference_counts = (
        dimension_rows.selectExpr(dimension.id, "true AS is_stored")
        .union(facts.selectExpr(dimension.id, "false"))
        .groupBy(dimension.id)
        .agg(
            *exprs(
                "bool_or(is_stored) AS is_stored", "count_if(NOT is_stored) AS facts"
            )
        )
    )
    metrics = {
        "row_count": "sum(copies)",
        "null_key_rows": "sum(copies) FILTER (WHERE NOT has_key)",
        "repeated_keys": "count_if(has_key AND copies > 1)",
        "surplus_rows": "sum(copies - 1) FILTER (WHERE has_key)",
        "unused_rows": "count_if(facts = 0)",
        "orphan_facts": "sum(facts) FILTER (WHERE NOT is_stored)",
    }
    combined = key_counts.selectExpr(
        "copies", f"{dimension.has_key} AS has_key"
    ).unionByName(reference_counts, allowMissingColumns=True)
    return combined.selectExpr(
        *(f"coalesce({agg_expr}, 0) AS {name}" for name, agg_expr in metrics.items())
    )


def find_order_anomalies(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order and violated rule. Only the few products with invalid prices are joined."""
    invalid_products = products.filter("product_price IS NULL OR product_price <= 0")
    invalid_price_lookup = Lookup(
        materialize_if_large(
            invalid_products.selectExpr("product_id", "true AS has_bad_price")
        ),
        ["product_id"],
        "left",
    )
    violations_sql = comma_separated(
        f"CASE WHEN {condition} THEN '{rule}' END"
        for rule, condition in ANOMALIES.items()
    )
    orders = look_up(facts, invalid_price_lookup, spread_by=["order_id"])
    return orders.selectExpr(
        "order_id", f"explode(array({violations_sql})) AS rule"
    ).filter("rule IS NOT NULL")


def profile_late_facts(facts: DataFrame) -> DataFrame:
    """Compute the fact count, late-arriving count (orders from earlier months) and maximum lag per UTC load date."""
    monthly_counts = facts.groupBy(
        *exprs(f"{utc_date('load_dttm')} AS load_date", f"{ORDER_MONTH} AS month")
    ).agg(*exprs("count(*) AS facts", "min(order_created_date) AS first_day"))
    return monthly_counts.groupBy("load_date").agg(
        *exprs(
            "sum(facts) AS fact_count",
            "sum(if(month < trunc(load_date, 'month'), facts, 0)) AS late_count",
            "count(month) AS months_touched",
            f"{period_of('min(month)')} AS oldest_period",
            "max(datediff(load_date, first_day)) AS max_lag_days",
        )
    )
