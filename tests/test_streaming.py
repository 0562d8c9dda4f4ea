"""Tests for streaming jobs with late, duplicate or out-of-order rows, and with interrupted runs.

All people and addresses here are fictional.
"""

from __future__ import annotations

import itertools
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom import schemas
from orderloom.schemas import D_CUSTOMER, F_ORDER, MART, STAGING, Table
from orderloom.sources.tables import open_tables
from orderloom.statements import statement
from orderloom.storage.store import Snapshot, Store
from orderloom.streaming import monitors, queries, staging
from orderloom.streaming.feeds import deduplicate_across_batches
from orderloom.streaming.live import LIVE_JOBS, LiveInputs
from orderloom.warehouse.facts import HELD_BACK_ORDERS
from tests.comparing import assert_rows, collect_rows
from tests.marketplace import make_arrow_table, make_df, assign_order_ids, write_tables


class LiveJob:
    """Test harness for restarting a streaming job after each batch of files lands."""

    def __init__(
        self, name: str, store: Store, folder: Path, **static_tables: list[dict]
    ):
        self.name = name
        self.store = store
        self.landing = folder / "landing"
        self.tables = open_tables(
            store.spark, write_tables(folder / "standing", **static_tables)
        )
        self.file_numbers = itertools.count()

    def land(self, table: Table, *rows: dict) -> LiveJob:
        folder = self.landing / table.name
        folder.mkdir(parents=True, exist_ok=True)
        # Write and then rename, so a running job never reads a partial file.
        pq.write_table(make_arrow_table(table, list(rows)), folder / "_writing")
        (folder / "_writing").rename(folder / f"{next(self.file_numbers)}.parquet")
        return self

    def run(self) -> Snapshot:
        return LIVE_JOBS[self.name](LiveInputs(str(self.landing), self.tables)).run(
            self.store, state_partitions=2
        )


def test_staging_deduplicates_across_runs_but_keeps_spelling_variants(store, tmp_path):
    job = LiveJob("stage-ext", store, tmp_path, ext_customers=[{}, {}])
    order = {"order_status": "in progress"}
    job.land(schemas.EXT_ORDERS, order, {"order_id": 2, "customer_id": 9}).run()
    snapshot = job.land(
        schemas.EXT_ORDERS,
        order,
        {"order_status": "in-progress"},
        {"customer_id": None},
    ).run()
    assert_rows(
        snapshot.read(STAGING),
        "order_id order_status",
        (1, "in_progress"),
        (1, "in_progress"),
    )
    assert_rows(
        snapshot.read(staging.ORDERS_WITHOUT_CUSTOMER),
        "order_id customer_id",
        (2, 9),
        (1, None),
    )


def test_heavily_duplicated_rows_are_emitted_exactly_once(spark, store):
    df = spark.range(0, 9000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id", "if(id % 6 = 0, '', NULL) AS text"
    )
    draft = store.draft()
    assert collect_rows(deduplicate_across_batches(draft, "rows", df)) == dict.fromkeys(
        collect_rows(df), 1
    )
    assert deduplicate_across_batches(draft, "rows", df).isEmpty()


def test_deduplication_reads_only_digest_partitions_for_batch_months(spark, store):
    draft = store.draft()
    deduplicate_across_batches(
        draft,
        "orders",
        make_df(spark, STAGING, {}, {"order_created_date": date(2023, 1, 1)}),
    )
    draft.tables["orders_seen"]["folders"][0] = "unreadable/period=2023-01"
    assert_rows(
        deduplicate_across_batches(
            draft, "orders", make_df(spark, STAGING, {}, {"order_id": 2})
        ),
        "order_id",
        (2,),
    )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_streaming_plans_contain_no_python_udfs(store, tmp_path, name):
    job = LiveJob(name, store, tmp_path)
    for table in (
        schemas.SRC1_ORDERS,
        schemas.SRC2_ORDERS,
        schemas.SRC2_LISTINGS,
        schemas.EXT_ORDERS,
        F_ORDER,
    ):
        job.land(table)
    stream_df = LIVE_JOBS[name](LiveInputs(str(job.landing), job.tables)).rows
    assert not re.search(
        "Python|Pandas|Arrow", stream_df._jdf.queryExecution().analyzed().toString()
    )


def test_orders_and_listings_are_joined_across_runs(store, tmp_path):
    job = LiveJob("stage-src2", store, tmp_path)
    job.land(schemas.SRC2_ORDERS, *assign_order_ids(*[{}] * 20)).land(
        schemas.SRC2_LISTINGS, {"product_id": 2}
    )
    assert_rows(job.run().read(STAGING), "order_id")

    job.land(schemas.SRC2_ORDERS, {}, {"order_id": 21, "product_id": 2}).land(
        schemas.SRC2_LISTINGS, {}, {}
    )
    assert_rows(
        job.run().read(STAGING), "order_id", *((order_id,) for order_id in range(1, 22))
    )

    repriced_listings = [
        {"product_id": product_id, "product_price": Decimal(12)}
        for product_id in (1, 2)
    ]
    staged_df = job.land(schemas.SRC2_LISTINGS, *repriced_listings).run().read(STAGING)
    assert collect_rows(staged_df, "product_price") == {(10,): 21, (12,): 21}


def test_staging_spreads_unexpected_hot_key_across_tasks(
    spark, store, tmp_path, as_if_large
):
    job = LiveJob("stage-src2", store, tmp_path)
    for table in (schemas.SRC2_ORDERS, schemas.SRC2_LISTINGS):
        (job.landing / table.name).mkdir(parents=True)
    streaming_job = LIVE_JOBS[job.name](LiveInputs(str(job.landing), job.tables))
    streaming_job.run(store)
    job.land(schemas.SRC2_ORDERS, *assign_order_ids(*[{}] * 400)).land(
        schemas.SRC2_LISTINGS, {}
    )
    rows_per_task = collect_rows(
        streaming_job.run(store).read(STAGING).selectExpr("input_file_name()")
    )
    assert rows_per_task.total() == 400 and max(rows_per_task.values()) < 120


def test_late_order_does_not_overwrite_newer_address(store, tmp_path):
    job = LiveJob("merge-customer", store, tmp_path, d_customer=[{}])
    address_update = {
        "order_created_date": date(2024, 6, 1),
        "customer_address": "3 New Street",
    }
    new_customer = {"customer_name": "Cy New"}
    first_snapshot = job.land(schemas.SRC1_ORDERS, address_update, new_customer).run()
    second_snapshot = job.land(
        schemas.SRC1_ORDERS,
        {"customer_address": "9 Old Road"},
        address_update | new_customer,
    ).run()
    assert_rows(
        second_snapshot.read(D_CUSTOMER),
        "customer_address",
        ("3 New Street",),
        ("3 New Street",),
    )
    key_columns = ("customer_id", "customer_name")
    assert collect_rows(second_snapshot.read(D_CUSTOMER), *key_columns) == collect_rows(
        first_snapshot.read(D_CUSTOMER), *key_columns
    )


def test_product_with_null_description_is_inserted_once_then_updated(store, tmp_path):
    job = LiveJob("merge-product", store, tmp_path)
    for month, product_type in enumerate(["glass", "toys", "soap"], 1):
        order = {
            "product_description": None,
            "product_type": product_type,
            "order_created_date": date(2024, month, 1),
        }
        assert_rows(
            job.land(schemas.SRC1_ORDERS, order).run().read(schemas.D_PRODUCT),
            "product_type",
            (product_type,),
        )


def test_job_with_trigger_interval_keeps_processing_new_files(store, tmp_path):
    job = LiveJob("count-statuses", store, tmp_path).land(F_ORDER, {})
    streaming_query = LIVE_JOBS[job.name](
        LiveInputs(str(job.landing), job.tables)
    ).start(store, "100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        job.land(F_ORDER, {"order_id": 2})
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_rows(
        store.snapshot().read(monitors.DAILY_STATUS_COUNTS), "count_order", (2,)
    )


def test_out_of_order_arrival_rematches_facts_with_same_merge_key(store, tmp_path):
    warehouse = {
        "d_craftsman": [{}],
        "d_product": [{}],
        "d_customer": [{}],
        "f_order": [{"order_status": "created"}],
    }
    job = LiveJob("merge-facts", store, tmp_path, **warehouse)
    second_order = {"order_id": 20, "order_status": "done"}
    assert_rows(
        job.land(schemas.SRC1_ORDERS, second_order).run().read(F_ORDER),
        "order_id order_status",
        (1, "done"),
    )

    first_order = {"order_id": 10, "order_status": "delivery"}
    unresolved_order = {"order_id": 30, "product_name": "Jug"}
    snapshot = job.land(
        schemas.SRC1_ORDERS, second_order, first_order, unresolved_order
    ).run()
    facts_df = snapshot.read(F_ORDER).selectExpr(
        "order_id = 1 AS was_stored", "order_status"
    )
    assert_rows(
        facts_df, "was_stored order_status", (True, "delivery"), (False, "done")
    )
    assert_rows(
        snapshot.read(HELD_BACK_ORDERS), "source_order_id unresolved", (30, "product")
    )


def test_mart_is_correct_after_each_batch(store, tmp_path):
    job = LiveJob("refresh-mart", store, tmp_path, d_customer=[{}], d_product=[{}])
    columns = "report_period median_time_order_completed top_craftsman_id"
    assert_rows(
        job.land(F_ORDER, {}).run().read(MART), columns, ("2024-03", Decimal(4), 1)
    )

    late_order = {
        "order_id": 2,
        "craftsman_id": 2,
        "order_completion_date": date(2024, 3, 10),
    }
    previous_month_order = late_order | {
        "order_id": 3,
        "order_created_date": date(2024, 2, 29),
    }
    mart_df = job.land(F_ORDER, late_order, previous_month_order).run().read(MART)
    assert_rows(
        mart_df, columns, ("2024-03", Decimal("4.5"), 2), ("2024-02", Decimal(10), 2)
    )


def test_duplicate_ids_are_counted_across_runs(store, tmp_path):
    job = LiveJob("watch-ext", store, tmp_path)
    columns = "row_count repeated_id_rows nonstandard_statuses"
    assert_rows(
        job.land(schemas.EXT_ORDERS, {}).run().read(monitors.SOURCE_QUALITY),
        columns,
        (1, 0, 0),
    )
    report_df = (
        job.land(schemas.EXT_ORDERS, {"order_status": "lost"})
        .run()
        .read(monitors.SOURCE_QUALITY)
    )
    assert_rows(report_df, columns, (2, 1, 1))
