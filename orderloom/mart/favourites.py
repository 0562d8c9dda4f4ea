"""Pre-aggregated order counts for finding each customer's top craftsman without rescanning their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ORDER_MONTH
from orderloom.operators.ranking import top_per_group
from orderloom.schemas import CRAFTSMAN_COUNTS
from orderloom.storage.store import Draft, RowFilter


def to_unit_counts(orders: DataFrame) -> DataFrame:
    """Project orders to the `CRAFTSMAN_COUNTS` schema, each with a count of 1."""
    return orders.selectExpr(
        "customer_id", f"{ORDER_MONTH} AS month", "craftsman_id", "1L AS order_count"
    )


def rebuild_counts(draft: Draft, orders: DataFrame) -> DataFrame:
    """Recompute the counts from all orders, overwrite the stored table and return it."""
    draft.replace(CRAFTSMAN_COUNTS, _sum_counts(to_unit_counts(orders), "month"))
    return draft.read(CRAFTSMAN_COUNTS)


def update_counts(
    draft: Draft,
    orders: DataFrame,
    month_filter: RowFilter,
    adjustment_filter: RowFilter | None = None,
) -> None:
    """Update the counts of selected customer months, given all orders in those months.

    Only adjustments are appended, so readers simply sum the rows and the update is idempotent.
    If `orders` or `month_filter` cover extra months, `adjustment_filter` selects the adjustments to append.
    """
    stored_counts = draft.read_or_empty(CRAFTSMAN_COUNTS, month_filter)
    negated_counts = stored_counts.withColumn("order_count", -stored_counts.order_count)
    adjustments = _sum_counts(
        to_unit_counts(orders).unionByName(negated_counts), "month"
    )
    draft.append(
        CRAFTSMAN_COUNTS,
        adjustment_filter(adjustments) if adjustment_filter else adjustments,
    )


def get_favourite_craftsmen(counts: DataFrame) -> DataFrame:
    """Return each customer's `top_craftsman_id` by order count, breaking ties by smallest id."""
    top_craftsmen = top_per_group(
        _sum_counts(counts), ["customer_id"], "craftsman_id", "order_count"
    )
    return top_craftsmen.selectExpr("customer_id", "craftsman_id AS top_craftsman_id")


def _sum_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    totals = counts.groupBy("customer_id", *extra_keys, "craftsman_id").agg(
        F.expr("sum(order_count) AS order_count")
    )
    return totals.filter("order_count <> 0")
