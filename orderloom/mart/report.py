"""Report metrics per customer and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    COMPLETION_DAYS,
    ORDER_MONTH,
    median_days,
    period_of,
)
from orderloom.functions.money import MEAN_PRICE, platform_earnings
from orderloom.functions.rows import exprs, names_where
from orderloom.functions.status import STATUS_COUNT_COLUMNS, STATUS_COUNTS
from orderloom.mart.favourites import get_favourite_craftsmen, to_unit_counts
from orderloom.mart.orders import OrderTables
from orderloom.operators.ranking import top_per_group_with_ties
from orderloom.schemas import AMOUNT, CUSTOMER_DETAILS, MART, MART_REJECTS
from orderloom.storage.store import Quarantine

REPORT_COLUMNS = [column for column in MART.columns if column != "id"]
# Required mart columns that warehouse data can leave null, mapped to the condition that detects it.
MISSING_VALUE_CONDITIONS = {
    **{column.name: f"{column.name} IS NULL" for column in CUSTOMER_DETAILS},
    "total_spent": "total_spent IS NULL",
    # Testing the count lets jobs that only check completeness skip computing the top category.
    "top_product_category": "typed_orders = 0",
    "report_period": "month IS NULL",
}
REJECTED = Quarantine(MART_REJECTS, "null_columns <> ''")
# The most frequent non-null product type, taking the smallest on ties. Needs one counter per type in each group.
TOP_CATEGORY = "mode(product_type, true)"
# Mart columns aggregated from a month's orders.
METRIC_COLUMNS = (
    "total_spent",
    "count_order",
    "avg_order_price",
    "median_time_order_completed",
    "top_product_category",
    *STATUS_COUNT_COLUMNS,
)


def build_customer_months(
    orders: DataFrame, customers: DataFrame, favourites: DataFrame | None = None
) -> DataFrame:
    """One row per customer and month with an order: `REPORT_COLUMNS`, `null_columns` and `latest_load`.

    `orders` are facts `with_products`. If they cover only some of a customer's months, also pass
    the `favourite_craftsmen` of the whole history.

    Orders are aggregated before they meet their customer. A busy customer is thus reduced in the
    tasks that read their orders, and the customer's long text columns are shuffled only once.
    """
    if favourites is None:
        favourites = get_favourite_craftsmen(to_unit_counts(orders))
    metrics = aggregate_monthly_metrics(
        orders, "max(greatest(load_dttm, product_load_dttm)) AS orders_loaded"
    )
    # Every customer has a favourite, but a left join lets the optimizer drop the join when the column is unused.
    enriched_metrics = metrics.join(favourites, "customer_id", "left").join(
        customers, "customer_id"
    )
    return select_report_columns(
        enriched_metrics, "greatest(orders_loaded, load_dttm) AS latest_load"
    )


def aggregate_monthly_metrics(orders: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute `METRIC_COLUMNS` and any `extra_aggs` per `customer_id` and `month`."""
    agg_exprs = exprs(
        f"CAST(sum(product_price) AS {AMOUNT.simpleString()}) AS total_spent",
        "count(*) AS count_order",
        f"{MEAN_PRICE} AS avg_order_price",
        f"{median_days(COMPLETION_DAYS)} AS median_time_order_completed",
        f"{TOP_CATEGORY} AS top_product_category",
        *STATUS_COUNTS,
        "count(product_type) AS typed_orders",
        *extra_aggs,
    )
    return orders.groupBy(*exprs("customer_id", f"{ORDER_MONTH} AS month")).agg(
        *agg_exprs
    )


def select_report_columns(enriched_metrics: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `REPORT_COLUMNS` and `null_columns` from monthly metrics joined to their customer and top craftsman."""
    derived = {
        "platform_earnings": platform_earnings("total_spent", AMOUNT),
        "report_period": period_of("month"),
    }
    columns = (
        f"{derived.get(column, column)} AS {column}" for column in REPORT_COLUMNS
    )
    return enriched_metrics.selectExpr(
        *columns,
        f"{names_where(MISSING_VALUE_CONDITIONS)} AS null_columns",
        *extra_exprs,
    )


def mart_rows(tables: OrderTables) -> DataFrame:
    """Return the rows a full rebuild of the mart would produce, without ids."""
    months = build_customer_months(tables.priced(), tables.customers)
    return months.filter(f"NOT {REJECTED.condition}").selectExpr(*REPORT_COLUMNS)


def rejected_rows(tables: OrderTables) -> DataFrame:
    months = build_customer_months(tables.priced(), tables.customers)
    return months.filter(REJECTED.condition).selectExpr(*MART_REJECTS.columns)


def count_orders_by_category(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy(
        *exprs("customer_id", f"{ORDER_MONTH} AS month", "product_type")
    )
    return grouped.agg(F.expr("count(*) AS order_count"))


def count_orders_by_craftsman(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id", "craftsman_id").agg(
        F.expr("count(*) AS order_count")
    )


def get_top_categories(tables: OrderTables) -> DataFrame:
    """Return the most ordered product types per customer and month, including ties.

    Null types and null months form their own groups. The window runs over aggregated counts, so each
    partition has one row per type regardless of the customer's order volume.
    """
    window_spec = "PARTITION BY customer_id, month ORDER BY order_count DESC"
    ranked = count_orders_by_category(tables.priced()).selectExpr(
        "*",
        f"rank() OVER ({window_spec}) AS place",
        f"count(*) OVER ({window_spec}) AS tied_types",
    )
    top_categories = ranked.filter("place = 1").join(
        tables.customers.select("customer_id"), "customer_id"
    )
    return top_categories.selectExpr(
        "customer_id",
        f"{period_of('month')} AS report_period",
        "product_type",
        "order_count",
        "tied_types",
    )


def get_top_craftsmen(tables: OrderTables) -> DataFrame:
    """Return each customer's top craftsmen by order count across all months, including ties.

    Avoids a window function, since a high-volume customer's partition could hold a large share of all craftsmen.
    """
    counts = count_orders_by_craftsman(tables.priced())
    top_craftsmen = top_per_group_with_ties(
        counts, ["customer_id"], "craftsman_id", "order_count", "tied_craftsmen"
    )
    return top_craftsmen.join(tables.customers.select("customer_id"), "customer_id")
