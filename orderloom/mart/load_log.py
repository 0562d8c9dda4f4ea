"""The mart's load log. Its latest timestamp is the watermark: the mart includes all data loaded up to that time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from orderloom.functions.dates import from_micros, timestamp_literal
from orderloom.schemas import LOAD_LOG
from orderloom.storage.store import Draft, Snapshot

# The watermark of a mart that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=timezone.utc)


def micros_to_watermark(micros: int | None) -> datetime:
    """Convert a `unix_micros` load time to a watermark, or return `INITIAL_WATERMARK` if it is null (no loads)."""
    return INITIAL_WATERMARK if micros is None else from_micros(micros)


def get_log_watermark(load_log: DataFrame) -> datetime:
    return micros_to_watermark(
        load_log.selectExpr("unix_micros(max(load_dttm))").first()[0]
    )


def get_current_watermark(snapshot: Snapshot) -> datetime:
    return get_log_watermark(_read_load_log(snapshot))


def log_watermark(draft: Draft, watermark: datetime) -> None:
    """Add the watermark to the load log with the next id."""
    load_log = _read_load_log(draft)
    entry = load_log.selectExpr(
        "coalesce(max(id), 0) + 1 AS id", f"{timestamp_literal(watermark)} AS load_dttm"
    )
    draft.replace(LOAD_LOG, load_log.union(entry).coalesce(1))


def _read_load_log(snapshot: Snapshot) -> DataFrame:
    """Read the log as one partition. It has one row per update regardless of data volume, so one file is enough."""
    return snapshot.read_or_empty(LOAD_LOG).coalesce(1)
