"""End-to-end jobs that read a folder of input tables and return their published results.

The input is never modified. Tables are published to `output`, which defaults to a new scratch folder.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import BATCH_TIME
from orderloom.mart.orders import OrderTables, read_order_tables
from orderloom.operators.joins import union_labelled
from orderloom.plans.mart_catch_up import catch_up
from orderloom.plans.mart_takeover import take_over_mart, build_takeover_report
from orderloom.plans.mart_update import build_mart
from orderloom.plans.warehouse_load import WarehouseLoad, summarize_load
from orderloom.schemas import F_ORDER, LEGACY_LOG, LEGACY_MART, MART
from orderloom.sources.tables import check_types, open_tables
from orderloom.storage.store import Store
from orderloom.warehouse.facts import read_latest_merge, join_dimensions

_CRAFTSMAN_COLUMNS = ("craftsman_name", "craftsman_email", "craftsman_address")
_CUSTOMER_COLUMNS = ("customer_name", "customer_email", "customer_address")
_ORDER_COLUMNS = (
    "order_created_date",
    "order_completion_date",
    "order_status",
    "load_dttm",
)


def warehouse_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Merge the sources with the warehouse in `folder` and return every fact with its dimensions and merge action.

    Stages the sources, merges the three dimensions, resolves the orders' surrogate keys and merges them into the
    fact table, then publishes all four tables atomically. `action` is inserted, updated or kept, and `stored_order_id`
    is null for a new fact. Reloading the same exports is idempotent.
    """
    tables = open_tables(spark, folder)
    warehouse = WarehouseLoad(
        tables, Store(spark, output), batch_time, initial=tables
    ).run()
    return join_dimensions(read_latest_merge(warehouse), warehouse).selectExpr(
        "order_id",
        "stored_order_id",
        "action",
        *_CRAFTSMAN_COLUMNS,
        *("product_name", "product_type", "product_price"),
        *_CUSTOMER_COLUMNS,
        *_ORDER_COLUMNS,
    )


def warehouse_first_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Run the initial warehouse load from the sources and return every fact with its dimensions.

    Equivalent to `warehouse_load` on an empty warehouse. Each staged order that isn't rejected becomes one
    fact row, and each natural key becomes one dimension row.
    """
    warehouse = WarehouseLoad(
        open_tables(spark, folder), Store(spark, output), batch_time
    ).run()
    return join_dimensions(warehouse.read(F_ORDER), warehouse).selectExpr(
        *("order_id", "craftsman_id", "product_id", "customer_id"),
        *_CRAFTSMAN_COLUMNS,
        *("product_name", "product_description", "product_type", "product_price"),
        *_CUSTOMER_COLUMNS,
        *_ORDER_COLUMNS,
    )


def warehouse_load_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Simulate failure recovery: stop a load before the fact merge, resume it, then rerun it as the next day's batch.

    Returns change counts per run and warehouse table. Run 1 must match an uninterrupted load and run 2 must show only
    kept rows, which verifies on real data that a failure causes neither data loss nor duplicates.
    """
    tables = open_tables(spark, folder)
    load = WarehouseLoad(tables, Store(spark, output), batch_time, initial=tables)
    load.run_through("dimensions")
    resumed_snapshot = load.run()
    rerun_snapshot = replace(load, batch_time=batch_time + timedelta(days=1)).run()
    summaries = union_labelled(
        "run_number",
        {"1": summarize_load(resumed_snapshot), "2": summarize_load(rerun_snapshot)},
    )
    return summaries.withColumn("run_number", summaries.run_number.cast("int"))


def mart_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the monthly customer mart from the whole warehouse.

    Returns one row per customer and month; see `schemas.MART` for the columns. Months missing a required value are
    published as rejects, and a new load log starts at the latest load time that the mart has processed.
    """
    return build_mart(read_order_tables(spark, folder), Store(spark, output)).read(MART)


def mart_takeover(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Migrate the mart that another job wrote to `legacy_mart`, correcting its rows and preserving their ids.

    `action` indicates whether a row was kept, corrected or inserted. Duplicate and surplus rows are quarantined, and
    the entries of `legacy_mart_log` seed the load log so that `update-mart` can run afterwards.
    """
    tables = open_tables(spark, folder)
    check_types(tables, (LEGACY_MART, LEGACY_LOG))
    legacy_mart = tables.read(LEGACY_MART)
    legacy_log = tables.read(LEGACY_LOG)
    return build_takeover_report(
        take_over_mart(
            legacy_mart, legacy_log, OrderTables.of(tables), Store(spark, output)
        )
    )


def mart_batch_replay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the warehouse's load history into the mart in quarterly batches and report on each batch.

    Returns one row per quarter in which orders became ready, with the delta size, the inserted and changed
    row counts, and the mart's totals after the batch. The final mart equals the result of `mart_build`.
    """
    return catch_up(read_order_tables(spark, folder), Store(spark, output))
