"""Replay of historical data through a streaming job, simulating live ingestion.

Each table is split into parts that reach a landing directory in two deliveries. The job processes the first
and stops. It is then restarted for the second and resumes from its checkpoint, as it would under a scheduler.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.skew import input_bytes
from orderloom.session import run_together, get_shuffle_partitions
from orderloom.storage import files
from orderloom.storage.store import Snapshot, Store
from orderloom.streaming.feeds import read_stream
from orderloom.streaming.sink import StreamJob

# The part numbers in each delivery. Each part becomes one micro-batch.
DELIVERIES = ((0,), (1, 2))
# Every state partition costs a commit per batch, so each should get at least this much input.
BYTES_PER_STATE_PARTITION = 2**19


class _ReplayFeed(NamedTuple):
    folder: str
    files_per_part: int

    def deliver(self, spark: SparkSession, parts: Iterable[int]) -> None:
        for part in parts:
            if files.exists(spark, pending_path := f"{self.folder}/waiting={part}"):
                files.rename(spark, pending_path, f"{self.folder}/landed-{part}")


def replay(
    store: Store, build_job: Callable[..., StreamJob], *tables: DataFrame
) -> Snapshot:
    """Replay each table as a stream through the job returned by `build_job`.

    Calling this again on the same store resumes an interrupted replay and is a no-op for a completed one.
    """
    spark = store.spark
    split_tables = partial(
        run_together,
        spark,
        [partial(_split_into_parts, table, store) for table in tables],
    )
    feeds = [
        _ReplayFeed(*feed) for feed in store.decide_once("replay.feeds", split_tables)
    ]
    streams = [
        read_stream(spark, f"{feed.folder}/landed-*", table.schema, feed.files_per_part)
        for feed, table in zip(feeds, tables)
    ]
    job = build_job(*streams)
    for parts in DELIVERIES:
        for feed in feeds:
            feed.deliver(spark, parts)
        job.run(store, estimate_state_partitions(*tables))
    return store.snapshot()


def estimate_state_partitions(*tables: DataFrame) -> int:
    """Estimate the number of state partitions from the input size, capped at the session's shuffle partitions."""
    num_partitions = math.ceil(
        sum(map(input_bytes, tables)) / BYTES_PER_STATE_PARTITION
    )
    return max(1, min(num_partitions, get_shuffle_partitions(tables[0].sparkSession)))


def _split_into_parts(table: DataFrame, store: Store) -> _ReplayFeed:
    """Split a table into replay parts. Each task assigns its rows round-robin, which avoids a shuffle."""
    folder = f"{store.root}/replayed/{files.generate_unique_name()}"
    part_expr = (
        f"pmod(monotonically_increasing_id(), {sum(map(len, DELIVERIES))}) AS waiting"
    )
    table.selectExpr("*", part_expr).write.partitionBy("waiting").parquet(folder)
    return _ReplayFeed(
        folder, max(1, len(files.list_names(store.spark, f"{folder}/waiting=0")))
    )
