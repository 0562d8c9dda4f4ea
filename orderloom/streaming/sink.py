"""A streaming sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.schemas import Table
from orderloom.session import temporary_settings
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import Draft, Snapshot, Store

# State never expires here, so RocksDB keeps it on disk instead of on the heap, and checkpoints upload only changelogs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on start, so two queries must not override it concurrently.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each of its micro-batches to a store's tables.

    For a stateful stream, `apply` must consume the whole batch exactly once, as that commits the state.
    The batch id is published atomically with the batch's changes, so a batch that Spark redelivers after
    a restart is detected and skipped. Spark's checkpoint is kept in the store, so starting the same
    job on the same store resumes it. The `initial` tables are published once, before the first batch.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Draft, DataFrame], object]
    output_mode: str = "append"
    initial: Sequence[tuple[Table, DataFrame]] = ()

    def start(
        self,
        store: Store,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every `interval` (e.g. "1 minute").

        `state_partitions` only takes effect on the first start and defaults to the session's shuffle partitions.
        """
        self._publish_initial(store)
        last_batch_key = f"{self.name}.last_batch"

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = store.draft()
            if batch_id <= draft.properties.get(last_batch_key, -1):
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(store.spark):
                self.apply(draft, batch_df)
            draft.properties[last_batch_key] = batch_id
            draft.publish()

        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(publish_batch)
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _query_start_lock, temporary_settings(
            store.spark, STATE_SETTINGS | partition_settings
        ):
            return writer.start()

    def run(self, store: Store, state_partitions: int | None = None) -> Snapshot:
        """Process all available data and return the latest snapshot."""
        self.start(store, state_partitions=state_partitions).awaitTermination()
        return store.snapshot()

    def _publish_initial(self, store: Store) -> None:
        draft = store.draft()
        missing_tables = [
            (table, df) for table, df in self.initial if table not in draft
        ]
        for table, df in missing_tables:
            draft.replace(table, df)
        if missing_tables:
            draft.publish()
