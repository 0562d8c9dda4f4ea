"""Diagnostic queries about the mart that only need the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import WATERMARK
from orderloom.mart import changes, delta, legacy, report
from orderloom.mart.load_log import get_log_watermark
from orderloom.mart.orders import OrderTables, read_order_tables
from orderloom.schemas import LEGACY_LOG, LEGACY_MART, MART_REJECTS
from orderloom.sources.tables import open_tables
from orderloom.storage.store import publish_table


def mart_refresh_scope(
    spark: SparkSession, folder: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """List the customers an update from the watermark would refresh, with the cause and the size of their history.

    Delta orders are counted by whether the order, the customer or the product is new. Use this to estimate the cost
    of an update or to diagnose a slow one.
    """
    return delta.compute_refresh_scope(read_order_tables(spark, folder), watermark)


def mart_restatements(
    spark: SparkSession, folder: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """List the report months restated by rows loaded after the watermark, and by how much.

    Late-arriving orders and changed customers or products affect months that were already reported. The `pending`
    columns hold the portion of each month's totals that is missing from a mart as of the watermark.
    """
    return changes.compute_restatements(read_order_tables(spark, folder), watermark)


def mart_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a legacy mart with a full rebuild, and flag the discrepancies an incremental update would cover.

    Returns one row per duplicate, surplus, changed or missing row of `legacy_mart`. A finding is `pending` if its
    customer has an order newer than the `legacy_mart_log` watermark; incremental updates would never fix the others.
    """
    warehouse = open_tables(spark, folder)
    tables = OrderTables.of(warehouse)
    discrepancies = legacy.find_discrepancies(
        warehouse.read(LEGACY_MART), report.mart_rows(tables)
    )
    return legacy.build_drift_report(
        discrepancies, tables, get_log_watermark(warehouse.read(LEGACY_LOG))
    )


def mart_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the customer months rejected for missing required values, with their order counts and amounts.

    `null_columns` lists what is missing: a customer attribute, all prices, all product types, or the month itself.
    """
    return publish_table(
        MART_REJECTS.name,
        report.rejected_rows(read_order_tables(spark, folder)),
        output,
    )


def top_category_ties(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's most ordered product types per month, including ties.

    The mart keeps only one of them; `tied_types` is the number of types tied for first place.
    """
    return report.get_top_categories(read_order_tables(spark, folder))


def top_craftsman_ties(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's top craftsmen by all-time order count, including ties.

    The mart keeps the one with the smallest id; `tied_craftsmen` is the number of craftsmen tied for first place.
    """
    return report.get_top_craftsmen(read_order_tables(spark, folder))
