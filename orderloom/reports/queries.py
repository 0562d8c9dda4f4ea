"""Report entry points. Each report reads its input tables from a folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import REPORT_DATE
from orderloom.mart.orders import OrderTables, read_order_tables
from orderloom.mart.report import mart_rows
from orderloom.reports import customers, estimates, monthly, workshops
from orderloom.schemas import D_CRAFTSMAN, D_PRODUCT, F_ORDER, MART
from orderloom.sources.staging import union_source_rows
from orderloom.sources.tables import open_tables, read_tables
from orderloom.storage.store import publish_table


def craftsman_month_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the craftsman mart: sales, earnings, buyers and completion time per craftsman and month.

    Earnings are sales minus the platform's share. Unlike the customer mart, this mart rejects no rows.
    """
    monthly_df = monthly.build_craftsman_months(
        *read_tables(spark, folder, F_ORDER, D_CRAFTSMAN, D_PRODUCT)
    )
    return publish_table("craftsman_report_mart", monthly_df, output)


def category_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank product types by monthly order count, with buyers, revenue and the exact median completion time.

    Types with equal order counts share a rank. Orders with a null type form a separate category.
    """
    return monthly.build_category_months(
        *read_tables(spark, folder, F_ORDER, D_PRODUCT)
    )


def platform_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the marketplace's monthly customers, orders and earnings, and their trend.

    Totals are aggregated from the customer mart, so the two reconcile exactly. A customer counts as new in their
    first month in the mart.
    """
    return monthly.build_platform_months(_get_customer_mart(spark, folder))


def top_customers_by_month(
    spark: SparkSession, folder: str, ranks: int = 10
) -> DataFrame:
    """Return each month's highest-spending customers and their share of its orders.

    Tied customers share a rank and are all included, so a month can have more than `ranks` rows.
    """
    return monthly.get_top_spenders(_get_customer_mart(spark, folder), ranks)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's order history in one row, including customers with no orders.

    `median_gap_days` is the median interval between order dates, a baseline for detecting unusual inactivity.
    """
    return customers.build_lifetime_summary(read_order_tables(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each month's new customers who order again in each later month.

    Returns one row per cohort (the month of a customer's first order) and month offset.
    """
    return customers.compute_cohort_retention(*read_tables(spark, folder, F_ORDER))


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild customer address history from source orders, since the dimension overwrites earlier addresses.

    Returns one row per period at an address, valid from its first order date until the next period starts.
    """
    return customers.build_address_history(
        union_source_rows(
            open_tables(spark, folder), customers.ADDRESS_HISTORY_INPUT_COLUMNS
        )
    )


def product_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price history of each article with multiple prices, including sales at each price.

    An article is identified by name and description. Its price versions are numbered by first order date.
    """
    return workshops.build_price_history(
        *read_tables(spark, folder, F_ORDER, D_PRODUCT)
    )


def open_order_aging(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize each craftsman's open orders by status and age, with their total value.

    Ages are measured as of the report date. Use this to find stalled production or deliveries.
    """
    return workshops.open_order_aging(
        *read_tables(spark, folder, F_ORDER, D_PRODUCT), report_date
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per product type and month, with totals because distinct counts are not additive.

    `level` identifies each row's grouping set. Order counts are exact; buyer estimates are usually within 1-2%.
    """
    return estimates.estimate_distinct_buyers(
        *read_tables(spark, folder, F_ORDER, D_PRODUCT)
    )


def approx_completion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completion time percentiles per product type.

    Returns the 50th, 90th and 99th percentiles over all completed orders, as a basis for delivery commitments.
    """
    return estimates.compute_completion_quantiles(
        *read_tables(spark, folder, F_ORDER, D_PRODUCT)
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customers, craftsmen and products with a large share of all orders.

    Includes every id with at least 1% of the orders and none with less than 0.5%. These keys are critical to the
    business and also cause join skew.
    """
    return estimates.find_heavy_hitters(*read_tables(spark, folder, F_ORDER))


def _get_customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored customer mart if it exists, otherwise compute it from the warehouse."""
    tables = open_tables(spark, folder)
    return tables.read(MART) if MART in tables else mart_rows(OrderTables.of(tables))
