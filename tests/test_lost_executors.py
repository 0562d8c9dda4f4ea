"""Tests that jobs produce the same results after executor loss, simulated by dropping shuffle output."""

from __future__ import annotations

import threading

import pytest

from orderloom.plans.queries import mart_build
from orderloom.session import temporary_settings
from orderloom.statements import statement
from orderloom.warehouse.queries import dim_key_assign, fact_merge
from tests.comparing import assert_distinct_ids, assert_matches_sql, assert_merged_ids


@pytest.fixture
def unreliable_cluster(spark, as_if_large):
    """Drop all shuffle output once per job, while a stage has both completed and pending tasks."""
    sc = spark.sparkContext
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def is_partially_complete(stage) -> bool:
        return (
            stage is not None
            and 0 < stage.numCompletedTasks < stage.numTasks - sc.defaultParallelism
        )

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                if any(
                    is_partially_complete(status_tracker.getStageInfo(stage_id))
                    for stage_id in status_tracker.getActiveStageIds()
                ):
                    affected_jobs.update(active_jobs)
                    map_output_tracker.removeOutputsOnHost(
                        sc._jsc.sc().env().blockManager().blockManagerId().host()
                    )

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(3 * sc.defaultParallelism)}
    ):
        injector_thread.start()
        yield
        stop_event.set()
        injector_thread.join()
    assert affected_jobs


def test_fact_merge_keeps_all_rows_with_distinct_ids(
    spark, unreliable_cluster, awkward_folder
):
    connection = assert_matches_sql(
        fact_merge(spark, awkward_folder), statement("fact_merge"), awkward_folder
    )
    assert_merged_ids(connection, "order_id", "stored_order_id")


def test_consecutive_ids_are_deterministic(spark, unreliable_cluster, awkward_folder):
    assert_matches_sql(
        dim_key_assign(spark, awkward_folder),
        statement("dim_key_assign"),
        awkward_folder,
    )


def test_mart_counts_each_order_once(spark, unreliable_cluster, awkward_folder):
    connection = assert_matches_sql(
        mart_build(spark, awkward_folder), statement("mart_build"), awkward_folder
    )
    assert_distinct_ids(connection, "id")
