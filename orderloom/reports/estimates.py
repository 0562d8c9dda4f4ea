"""Order metrics computed by merging bounded-size sketches and histograms instead of shuffling the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import COMPLETION_DAYS, ORDER_MONTH, period_of
from orderloom.functions.rows import exprs, stack_expr
from orderloom.mart.orders import get_dated_orders
from orderloom.warehouse.dimensions import DIMENSIONS

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per group.
HLL_REGISTER_BITS = 14
QUANTILE_PERCENTS = (50, 90, 99)
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
TRACKED_KEYS = 3000
# Midway between 0.5% and 1%. Given that error, keys below 0.5% are never reported and keys at 1% or more always are.
HEAVY_HITTER_SHARE = 0.0075
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_distinct_buyers(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and product type, by month, by product type and overall.

    HyperLogLog sketches are built once at the finest grain, then unioned for the other three levels.
    """
    sketches = (
        get_dated_orders(facts, products)
        .groupBy(*exprs(f"{ORDER_MONTH} AS month", "product_type"))
        .agg(
            *exprs(
                "count(*) AS orders",
                f"hll_sketch_agg(customer_id, {HLL_REGISTER_BITS}) AS sketch",
            )
        )
    )
    estimates = sketches.cube("month", "product_type").agg(
        *exprs(
            "array('month_type', 'month', 'type', 'all')[int(grouping_id())] AS level",
            "sum(orders) AS count_order",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS buyers",
        )
    )
    return estimates.selectExpr(
        "level",
        f"{period_of('month')} AS report_period",
        "product_type",
        "count_order",
        "buyers",
    )


def compute_completion_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the median and tail percentiles of days to completion per product type.

    Durations are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        get_dated_orders(facts.filter("order_completion_date IS NOT NULL"), products)
        .groupBy(*exprs("product_type", f"{COMPLETION_DAYS} AS days"))
        .agg(F.expr("count(*) AS orders"))
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(orders) OVER (PARTITION BY product_type ORDER BY days) AS reached",
        "sum(orders) OVER (PARTITION BY product_type) AS total",
    )
    quantile_exprs = (
        f"min(days) FILTER (WHERE 100 * reached >= {q} * total) AS p{q}_days"
        for q in QUANTILE_PERCENTS
    )
    return cumulative.groupBy("product_type").agg(
        *exprs(
            "sum(orders) AS count_order",
            "min(days) AS min_days",
            "max(days) AS max_days",
            *quantile_exprs,
        )
    )


def find_heavy_hitters(facts: DataFrame) -> DataFrame:
    """Find the craftsmen, products and customers with about 1% or more of all orders, in a single pass."""
    entities = [dimension.entity for dimension in DIMENSIONS]
    merge_groups = facts.selectExpr(
        "*", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group"
    ).groupBy("merge_group")
    partial_sketches = merge_groups.agg(
        *exprs(
            *(
                f"approx_top_k_accumulate({entity}_id, {TRACKED_KEYS}) AS {entity}"
                for entity in entities
            )
        ),
        F.expr("count(*) AS orders"),
    )
    merged_sketches = (
        partial_sketches.selectExpr(
            "orders",
            stack_expr(
                ((f"'{entity}'", entity) for entity in entities), ["entity", "sketch"]
            ),
        )
        .groupBy("entity")
        .agg(
            *exprs(
                f"approx_top_k_combine(sketch, {TRACKED_KEYS}) AS sketch",
                "sum(orders) AS total_orders",
            )
        )
    )
    estimates = merged_sketches.selectExpr(
        "entity",
        "total_orders",
        f"inline(approx_top_k_estimate(sketch, {TRACKED_KEYS}))",
    )
    return estimates.filter(f"count >= {HEAVY_HITTER_SHARE} * total_orders").selectExpr(
        "entity", "item AS entity_id", "count AS estimated_orders", "total_orders"
    )
