"""Writers for customer months: valid rows go to the mart with stable ids, and the rest to its rejects table.

Metrics are observed in the write stage, where Spark counts each task exactly once. That is not guaranteed
for stages before a shuffle.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs
from orderloom.mart import changes
from orderloom.mart.favourites import rebuild_counts, get_favourite_craftsmen
from orderloom.mart.load_log import micros_to_watermark
from orderloom.mart.orders import OrderTables
from orderloom.mart.report import REJECTED, build_customer_months
from orderloom.operators.numbering import with_new_ids
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import MART
from orderloom.storage.store import Draft, Snapshot

_LAST_ID_KEY = f"{MART.name}.last_id"
_IS_ACCEPTED = "null_columns = ''"


class RowChanges(NamedTuple):
    """Change metrics for a write to the mart, excluding rejected rows."""

    inserted_rows: int
    changed_rows: int
    removed_rows: int
    spent_change: Decimal


def get_last_mart_id(snapshot: Snapshot) -> int:
    """Return the highest id assigned since the mart was built. It is published with the mart to prevent id reuse."""
    return snapshot.properties.get(_LAST_ID_KEY, 0)


def build_all_months(draft: Draft, tables: OrderTables) -> DataFrame:
    """Build all customer months in the warehouse, joining orders once and storing their counts for later updates."""
    orders = materialize_if_large(tables.priced().drop("order_id", "product_id"))
    return build_customer_months(
        orders, tables.customers, get_favourite_craftsmen(rebuild_counts(draft, orders))
    )


def write_all_months(draft: Draft, months: DataFrame, last_id: int = 0) -> datetime:
    """Overwrite the mart and its rejects with the output of `build_all_months`, and return the latest load time."""
    observation = Observation()
    metric_exprs = exprs(
        f"greatest(max(id), {last_id}) AS last_id",
        "unix_micros(max(latest_load)) AS latest_load",
    )
    draft.replace(
        MART,
        _assign_mart_ids(months, last_id).observe(observation, *metric_exprs),
        REJECTED,
        gathered=True,
    )
    draft.properties[_LAST_ID_KEY] = observation.get["last_id"]
    return micros_to_watermark(observation.get["latest_load"])


def write_changes(draft: Draft, change_rows: DataFrame) -> RowChanges:
    """Merge the output of `changes.classify_changes` into the mart. Existing rows keep their ids."""
    last_id = get_last_mart_id(draft)
    metric_exprs = exprs(
        *(
            f"count_if({_IS_ACCEPTED} AND change_type = '{change_type}') AS {change_type}_rows"
            for change_type in changes.CHANGE_TYPES
        ),
        sum_or_zero(f"if({_IS_ACCEPTED}, spent_change, 0)") + " AS spent_change",
        f"greatest(max(id), {last_id}) AS last_id",
    )
    updates = change_rows.selectExpr(
        "id",
        "latest.*",
        "change_type",
        "coalesce(new.total_spent, 0) - coalesce(old.total_spent, 0) AS spent_change",
    )
    observation = Observation()
    updates_with_ids = _assign_mart_ids(updates, last_id).observe(
        observation, *metric_exprs
    )
    draft.upsert(
        MART,
        updates_with_ids,
        REJECTED,
        removed="change_type = 'removed'",
        gathered=True,
    )
    metrics = observation.get
    draft.properties[_LAST_ID_KEY] = metrics.pop("last_id")
    return RowChanges(**metrics)


def _assign_mart_ids(months: DataFrame, last_id: int) -> DataFrame:
    """Assign the next ids to new mart rows. The required sort also clusters the rows by month for the write."""
    return with_new_ids(
        months,
        "id",
        F.lit(last_id),
        ["report_period", "customer_id"],
        wanted=_IS_ACCEPTED,
    )
