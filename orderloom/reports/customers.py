"""Customer reports over the full order history.

Orders are pre-aggregated to one row per customer and day or month. Each customer's window partition
is therefore bounded by the number of days or months, regardless of their order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ORDER_MONTH, median_days, period_of
from orderloom.functions.money import platform_earnings, sum_or_zero
from orderloom.functions.rows import exprs, comma_separated, all_not_null
from orderloom.mart.orders import OrderTables, get_dated_orders
from orderloom.schemas import TOTAL
from orderloom.warehouse.dimensions import CUSTOMER

ADDRESS_HISTORY_INPUT_COLUMNS = (
    *CUSTOMER.key,
    "customer_address",
    "order_created_date",
)


def build_lifetime_summary(tables: OrderTables) -> DataFrame:
    """Summarise each stored customer's orders, spend, active months, craftsmen and median gap between order dates."""
    orders = get_dated_orders(tables.facts, tables.products).withColumnRenamed(
        "order_created_date", "day"
    )
    daily_totals = (
        orders.groupBy("customer_id", "day")
        .agg(*exprs("count(*) AS orders", "sum(product_price) AS spent"))
        .selectExpr(
            "*", "lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS day_before"
        )
    )
    lifetime_metrics = daily_totals.groupBy("customer_id").agg(
        *exprs(
            "sum(orders) AS count_order",
            "count_if(NOT trunc(day, 'month') <=> trunc(day_before, 'month')) AS active_months",
            f"{sum_or_zero('spent')} AS spent",
            "min(day) AS first_date",
            "max(day) AS last_date",
            f"{median_days('datediff(day, day_before)')} AS median_gap_days",
        )
    )
    craftsman_counts = orders.groupBy("customer_id").agg(
        F.expr("count(DISTINCT craftsman_id) AS craftsman_count")
    )
    return tables.customers.join(
        lifetime_metrics.join(craftsman_counts, "customer_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("count_order", "active_months", "craftsman_count")
        ),
        f"CAST(coalesce(spent, 0) AS {TOTAL.simpleString()}) AS total_spent",
        f"{platform_earnings('coalesce(spent, 0)')} AS platform_earnings",
        "first_date",
        "last_date",
        "median_gap_days",
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    monthly_activity = (
        facts.filter("order_created_date IS NOT NULL")
        .groupBy(*exprs("customer_id", f"{ORDER_MONTH} AS month"))
        .agg(F.expr("count(*) AS orders"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS first_month")
    )
    cohort_activity = monthly_activity.groupBy("first_month", "month").agg(
        *exprs("count(*) AS active_customers", "sum(orders) AS count_order")
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    return cohort_activity.selectExpr(
        f"{period_of('first_month')} AS cohort",
        "int(months_between(month, first_month)) AS months_later",
        "active_customers",
        "count_order",
        "max(active_customers) OVER (PARTITION BY first_month) AS cohort_size",
    ).selectExpr("*", "active_customers / cohort_size AS retention")


def build_address_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer addresses from orders with the `ADDRESS_HISTORY_INPUT_COLUMNS`."""
    customer_window = (
        f"PARTITION BY {comma_separated(CUSTOMER.key)} ORDER BY valid_from"
    )
    daily_addresses = (
        orders.filter(all_not_null(ADDRESS_HISTORY_INPUT_COLUMNS))
        .groupBy(*exprs(*CUSTOMER.key, "order_created_date AS valid_from"))
        .agg(F.expr("max(customer_address) AS customer_address"))
    )
    with_previous_address = daily_addresses.selectExpr(
        "*", f"lag(customer_address) OVER ({customer_window}) AS address_before"
    )
    return with_previous_address.filter(
        "NOT customer_address <=> address_before"
    ).selectExpr(
        *CUSTOMER.key,
        f"row_number() OVER ({customer_window}) AS version",
        "customer_address",
        "valid_from",
        f"lead(valid_from) OVER ({customer_window}) AS valid_to",
    )
