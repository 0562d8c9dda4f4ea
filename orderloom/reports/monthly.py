"""Monthly metrics per craftsman, per product type and for the whole marketplace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    COMPLETION_DAYS,
    ORDER_MONTH,
    median_days,
    period_of,
)
from orderloom.functions.money import platform_earnings, sum_or_zero
from orderloom.functions.rows import exprs
from orderloom.functions.status import STATUS_COUNT_COLUMNS, STATUS_COUNTS
from orderloom.mart.orders import get_dated_orders
from orderloom.mart.report import TOP_CATEGORY
from orderloom.operators.joins import Lookup, join
from orderloom.schemas import AMOUNT, TOTAL
from orderloom.storage.scratch import materialize

_MEDIAN_COMPLETION_EXPR = (
    f"{median_days(COMPLETION_DAYS)} AS median_time_order_completed"
)


def build_craftsman_months(
    facts: DataFrame, craftsmen: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly sales, earnings split, buyers, completion time, top category and status counts per craftsman."""
    monthly_metrics = _aggregate_monthly_metrics(
        get_dated_orders(facts, products),
        "craftsman_id",
        f"{sum_or_zero(data_type=AMOUNT)} AS total_sales",
        f"{TOP_CATEGORY} AS top_product_category",
        _MEDIAN_COMPLETION_EXPR,
        *STATUS_COUNTS,
    )
    fee_expr = platform_earnings("total_sales", AMOUNT)
    return monthly_metrics.join(craftsmen, "craftsman_id").selectExpr(
        "craftsman_id",
        f"{period_of('month')} AS report_period",
        "craftsman_name",
        "total_sales",
        f"{fee_expr} AS platform_earnings",
        f"CAST(total_sales - {fee_expr} AS {AMOUNT.simpleString()}) AS craftsman_earnings",
        "count_order",
        "customer_count",
        "median_time_order_completed",
        "top_product_category",
        *STATUS_COUNT_COLUMNS,
    )


def build_category_months(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly orders, buyers, revenue, completion time and rank by order count per product type."""
    monthly_metrics = _aggregate_monthly_metrics(
        get_dated_orders(facts, products),
        "product_type",
        f"{sum_or_zero()} AS total_spent",
        _MEDIAN_COMPLETION_EXPR,
    )
    return monthly_metrics.selectExpr(
        f"{period_of('month')} AS report_period",
        "product_type",
        "count_order",
        "customer_count",
        "total_spent",
        f"{platform_earnings('total_spent')} AS platform_earnings",
        "median_time_order_completed",
        "rank() OVER (PARTITION BY month ORDER BY count_order DESC) AS popularity_rank",
    )


def build_platform_months(mart: DataFrame) -> DataFrame:
    """Aggregate the customer mart by month, with month-over-month spend change and year-to-date earnings."""
    first_period_expr = (
        "min(report_period) OVER (PARTITION BY customer_id) AS first_period"
    )
    agg_exprs = exprs(
        "count(*) AS customer_count",
        "count_if(report_period = first_period) AS new_customers",
        "sum(count_order) AS count_order",
        "sum(count_order_not_done) AS count_order_not_done",
        f"{sum_or_zero('total_spent')} AS total_spent",
        f"{sum_or_zero('platform_earnings')} AS platform_earnings",
    )
    monthly_totals = materialize(
        mart.selectExpr("*", first_period_expr).groupBy("report_period").agg(*agg_exprs)
    )
    next_period_expr = period_of("add_months(to_date(report_period, 'yyyy-MM'), 1)")
    previous_month_spend = monthly_totals.selectExpr(
        f"{next_period_expr} AS report_period", "total_spent AS spent_before"
    )
    ytd_earnings_expr = "sum(platform_earnings) OVER (PARTITION BY left(report_period, 4) ORDER BY report_period)"
    return monthly_totals.join(
        previous_month_spend, "report_period", "left"
    ).selectExpr(
        *monthly_totals.columns,
        f"CAST(total_spent - spent_before AS {TOTAL.simpleString()}) AS spent_change",
        f"CAST({ytd_earnings_expr} AS {TOTAL.simpleString()}) AS earnings_year_to_date",
    )


def get_top_spenders(mart: DataFrame, max_rank: int) -> DataFrame:
    """Return each month's highest-spending customers up to `max_rank`. Ties share a rank and are all included.

    Distinct amounts are ranked rather than customers, so even a very large tie is never shuffled to a single task.
    """
    output_columns = [
        "customer_name",
        "total_spent",
        "count_order",
        "top_product_category",
    ]
    customer_months = materialize(
        mart.selectExpr("report_period", "customer_id", *output_columns)
    )
    spend_window = "OVER (PARTITION BY report_period ORDER BY total_spent DESC)"
    ranked_amounts = (
        customer_months.groupBy("report_period", "total_spent")
        .agg(F.expr("count(*) AS customers"))
        .selectExpr("*", f"row_number() {spend_window} AS place")
        .filter(f"place <= {max_rank}")
        .selectExpr(
            "report_period",
            "total_spent",
            f"int(sum(customers) {spend_window} - customers + 1) AS spend_rank",
        )
        .filter(f"spend_rank <= {max_rank}")
    )
    monthly_order_counts = customer_months.groupBy("report_period").agg(
        F.expr("sum(count_order) AS month_orders")
    )
    # Small enough to broadcast: at most `max_rank` rows per month.
    top_amounts = F.broadcast(
        ranked_amounts.join(monthly_order_counts, "report_period")
    )
    return customer_months.join(
        top_amounts, ["report_period", "total_spent"]
    ).selectExpr(
        "report_period",
        "customer_id",
        "spend_rank",
        *output_columns,
        "count_order / month_orders AS order_share",
    )


def _aggregate_monthly_metrics(
    orders: DataFrame, group_column: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate by `group_column` and month, adding `count_order` and `customer_count`.

    Distinct customers are counted separately, as a combined aggregation would keep a median buffer per customer.
    """
    join_keys = [group_column, "month"]
    grouped = orders.groupBy(*exprs(group_column, f"{ORDER_MONTH} AS month"))
    customer_counts = grouped.agg(
        F.expr("count(DISTINCT customer_id) AS customer_count")
    )
    return join(
        grouped.agg(*exprs("count(*) AS count_order", *agg_exprs)),
        Lookup(customer_counts, join_keys, null_safe=[group_column]),
    )
