"""Detection of mart customers that no longer exist in the warehouse.

Merging or deleting a customer leaves no load timestamp, so deletions can only be found by comparing
ids. A checksum of the ids lets most updates skip that comparison.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.rows import exprs
from orderloom.mart.changes import read_stored_months
from orderloom.schemas import MART, TOUCHED_MONTHS
from orderloom.session import create_empty_df
from orderloom.storage.store import Draft

_ROSTER_KEY = f"{MART.name}.customers"


def note_customers(draft: Draft, customers: DataFrame) -> bool:
    """Record a checksum of the customer ids and return whether all customers of the previous version still exist."""
    previous_state = draft.properties.get(_ROSTER_KEY, {})
    checksum_expr = "bit_xor(xxhash64(customer_id))"
    previous_range_checksum = f"{checksum_expr} FILTER (WHERE customer_id <= {previous_state.get('last_id') or 0})"
    last_id, full_checksum, previous_range_checksum = customers.selectExpr(
        "max(customer_id)", checksum_expr, previous_range_checksum
    ).first()
    draft.properties[_ROSTER_KEY] = {
        "version": draft.version,
        "last_id": last_id,
        "checksum": full_checksum,
    }
    return (previous_state.get("version"), previous_state.get("checksum")) == (
        draft.version - 1,
        previous_range_checksum,
    )


def find_orphaned_months(
    draft: Draft, customers: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the stored months of customers that no longer exist, as `TOUCHED_MONTHS` rows with no delta orders."""
    if note_customers(draft, customers):
        return create_empty_df(draft.spark, TOUCHED_MONTHS.schema)
    periods = (
        read_stored_months(draft)
        .groupBy("customer_id")
        .agg(*exprs("collect_list(struct(report_period)) AS periods"))
    )
    orphaned = periods.join(customers, "customer_id", "left_anti").selectExpr(
        "customer_id", "inline(periods)"
    )
    return orphaned.selectExpr(
        "customer_id",
        "date(report_period) AS month",
        "0L AS delta_orders",
        f"{timestamp_literal(watermark)} AS latest_load",
    )
