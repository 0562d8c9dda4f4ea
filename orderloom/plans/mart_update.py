"""Full builds and incremental updates of the customer mart.

Invariant: after any sequence of updates, the mart equals the result of a full build.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation

from orderloom.functions.dates import (
    UNDATED,
    as_utc,
    date_literal,
    from_micros,
    period_of,
    period_start,
    order_in_periods,
)
from orderloom.functions.rows import exprs
from orderloom.mart import changes
from orderloom.mart.delta import summarize_delta, get_touched_months
from orderloom.mart.favourites import (
    get_favourite_craftsmen,
    to_unit_counts,
    update_counts,
)
from orderloom.mart.load_log import (
    micros_to_watermark,
    get_current_watermark,
    log_watermark,
)
from orderloom.mart.orders import OrderTables, with_products
from orderloom.mart.refresh import ensure_counts, refresh_months
from orderloom.mart.report import build_customer_months
from orderloom.mart.roster import note_customers, find_orphaned_months
from orderloom.mart.writing import build_all_months, write_all_months, write_changes
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import LOAD_LOG, MART, TOUCHED_MONTHS, Table
from orderloom.session import run_together
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import Draft, Snapshot, Store


@dataclass(frozen=True)
class MartUpdate:
    """A prepared update whose rows are written but not visible to readers until `commit`."""

    draft: Draft
    new_watermark: datetime | None

    def commit(self) -> Snapshot:
        """Log the watermark and publish it together with the rows.

        An empty delta leaves the watermark unchanged: advancing it to the current time would skip rows
        that an in-progress load has already timestamped but not yet published.
        """
        if self.new_watermark:
            log_watermark(self.draft, self.new_watermark)
        return self.draft.publish()


def build_mart(
    tables: OrderTables, store: Store, as_of: datetime | None = None
) -> Snapshot:
    """Rebuild the mart from all orders, or from those ready at `as_of`, and start a new load log."""
    draft = store.draft()
    draft.drop(LOAD_LOG, TOUCHED_MONTHS)

    def write_rows() -> datetime:
        return write_all_months(
            draft, build_all_months(draft, tables.as_of(as_of) if as_of else tables)
        )

    with scratch_scope(store.spark):
        latest_load, _ = run_together(
            store.spark, [write_rows, partial(note_customers, draft, tables.customers)]
        )
    log_watermark(draft, as_of or latest_load)
    return draft.publish()


def update_mart(
    tables: OrderTables, store: Store, redo_after: datetime | None = None
) -> Snapshot:
    """Incrementally update the mart with data loaded after its watermark, or after `redo_after` if that is earlier."""
    return prepare_update(tables, store, redo_after).commit()


def prepare_update(
    tables: OrderTables, store: Store, redo_after: datetime | None = None
) -> MartUpdate:
    """Find the delta, recompute the affected months and write their rows without publishing."""
    draft = store.draft()
    watermark = get_current_watermark(draft)
    since = min(watermark, as_utc(redo_after)) if redo_after else watermark
    observation = Observation()
    delta_metrics = exprs(
        "unix_micros(max(latest_load)) AS latest",
        f"collect_set(coalesce({period_of('month')}, '{UNDATED}')) AS periods",
    )
    with scratch_scope(store.spark):
        orphaned = find_orphaned_months(draft, tables.customers, since)
        draft.replace(
            TOUCHED_MONTHS,
            get_touched_months(tables, since)
            .union(orphaned)
            .observe(observation, *delta_metrics),
        )
        latest_load = micros_to_watermark(observation.get["latest"])
        periods = observation.get["periods"]
        if periods or MART not in draft:
            ensure_counts(draft, tables.facts, tables.products)
            facts = tables.facts.filter(order_in_periods(periods))
            refresh_months(
                draft,
                draft.read(TOUCHED_MONTHS),
                facts,
                tables.customers,
                tables.products,
            )
    return MartUpdate(draft, latest_load if latest_load > watermark else None)


def backfill_months(
    tables: OrderTables, store: Store, first_period: str, last_period: str
) -> Snapshot:
    """Recompute a range of months (yyyy-MM, inclusive), leaving other months and the load log unchanged."""
    first_month = period_start(first_period)
    last_month = period_start(last_period)
    if last_month < first_month:
        raise ValueError(
            f"The range of months ends in {last_period}, before it starts in {first_period}."
        )
    draft = store.draft()
    draft.drop(TOUCHED_MONTHS)
    stored_months = changes.read_stored_months(draft).filter(
        f"report_period BETWEEN '{first_month:%Y-%m}' AND '{last_month:%Y-%m}'"
    )
    in_range = (
        f"BETWEEN {date_literal(first_month)} AND last_day({date_literal(last_month)})"
    )
    with scratch_scope(store.spark):
        orders = materialize_if_large(
            with_products(
                tables.facts.filter(f"order_created_date {in_range}"), tables.products
            )
        )
        ensure_counts(draft, tables.facts, tables.products)
        update_counts(draft, orders, lambda counts: counts.filter(f"month {in_range}"))
        # Stored counts for other months may be as stale as their mart rows, so read the history from the fact table.
        order_history = with_products(
            changes.build_customer_filter(orders, exactly=False)(tables.facts),
            tables.products,
        )
        recomputed_months = build_customer_months(
            orders,
            tables.customers,
            get_favourite_craftsmen(to_unit_counts(order_history)),
        )
        write_changes(draft, changes.diff_months(stored_months, recomputed_months))
    return draft.publish()


def advance_watermark(tables: OrderTables, store: Store) -> DataFrame:
    """Mark the delta as processed without changing mart rows, for a mart already brought up to date by backfills.

    Returns the `summarize_delta` result, which is published with the log as an audit record of the skipped delta.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        summary = summarize_delta(tables, get_current_watermark(draft))
        audit_table = Table("mart_passed_delta", summary.schema)
        draft.replace(audit_table, summary)
    order_count, watermark_micros = (
        draft.read(audit_table)
        .selectExpr("delta_orders", "unix_micros(next_watermark)")
        .first()
    )
    if order_count:
        log_watermark(draft, from_micros(watermark_micros))
    return draft.publish().read(audit_table)
