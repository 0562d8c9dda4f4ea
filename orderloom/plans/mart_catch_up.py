"""Catch the mart up on a long load history in batches of one calendar quarter.

Each quarter is published separately, so a failure loses one quarter's work and a restart resumes from there.
The warehouse tables are joined only once, regardless of the number of quarters.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from orderloom.functions.dates import (
    ORDER_MONTH,
    from_micros,
    timestamp_literal,
    utc_date,
)
from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs
from orderloom.mart.load_log import get_current_watermark, log_watermark
from orderloom.mart.orders import LOAD_TIME_COLUMNS, READY_TIME, OrderTables
from orderloom.mart.refresh import (
    RecomputedMonths,
    ensure_counts,
    recompute_months,
    revise_mart,
)
from orderloom.mart.writing import RowChanges
from orderloom.schemas import (
    BIGINT,
    CRAFTSMAN_COUNTS,
    CUSTOMER_DETAILS,
    INSTANT,
    LOAD_LOG,
    MART,
    TEXT,
    TOTAL,
    TOUCHED_MONTHS,
    declare_table,
    required_field,
)
from orderloom.session import create_empty_df, run_together
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.store import Draft, Store

BATCHES = declare_table(
    "mart_catch_up_batches",
    required_field(
        "batch", TEXT, "The UTC quarter in which the batch's orders became ready"
    ),
    required_field("delta_orders", BIGINT),
    required_field("touched_customers", BIGINT),
    required_field("inserted_rows", BIGINT),
    required_field(
        "changed_rows",
        BIGINT,
        "Stored rows with an order in the batch or a new top craftsman",
    ),
    required_field("mart_rows", BIGINT, "Size of the mart after the batch"),
    required_field("total_spent", TOTAL, "All spending in the mart after the batch"),
    required_field("watermark", INSTANT),
)


def catch_up(tables: OrderTables, store: Store) -> DataFrame:
    """Process all orders after the mart's watermark and return one `BATCHES` row per quarter."""
    snapshot = store.snapshot()
    mart_rows, total_spent = (
        snapshot.read_or_empty(MART)
        .selectExpr("count(*)", sum_or_zero("total_spent"))
        .first()
    )
    report_rows = []
    with scratch_scope(store.spark):
        orders = materialize(_select_orders_with_ready_time(tables))
        is_pending = (
            f"ready > unix_micros({timestamp_literal(get_current_watermark(snapshot))})"
            if LOAD_LOG in snapshot
            else "true"
        )
        touched_months = materialize(
            _get_touched_months_by_batch(orders.filter(is_pending))
        )
        for batch, row_changes in _apply_batches(
            store, orders, tables.customers, touched_months
        ):
            mart_rows += row_changes.inserted_rows - row_changes.removed_rows
            total_spent += row_changes.spent_change
            totals = {
                "mart_rows": mart_rows,
                "total_spent": total_spent,
                "watermark": from_micros(batch.watermark),
            }
            report_rows.append(batch.asDict() | row_changes._asdict() | totals)
    if not report_rows:
        return create_empty_df(store.spark, BATCHES.schema)
    draft = store.draft()
    draft.replace(
        BATCHES,
        store.spark.createDataFrame(pa.Table.from_pylist(report_rows)).coalesce(1),
    )
    return draft.publish().read(BATCHES)


def _select_orders_with_ready_time(tables: OrderTables) -> DataFrame:
    """Select the order columns that every batch reads. `ready` is in epoch microseconds for Parquet filter pushdown."""
    orders = tables.joined().selectExpr("*", f"unix_micros({READY_TIME}) AS ready")
    return orders.drop(
        "product_id", *LOAD_TIME_COLUMNS, *(column.name for column in CUSTOMER_DETAILS)
    )


def _get_touched_months_by_batch(pending_orders: DataFrame) -> DataFrame:
    """Aggregate pending orders by batch, customer and month, clustered by batch to enable data skipping."""
    quarter_start = f"trunc({utc_date('timestamp_micros(ready)')}, 'quarter') AS start"
    grouped = pending_orders.groupBy(
        *exprs(quarter_start, "customer_id", f"{ORDER_MONTH} AS month")
    )
    touched_months = grouped.agg(
        *exprs("count(*) AS orders", "max(ready) AS latest_load")
    ).sortWithinPartitions("start")
    return touched_months.selectExpr(
        "concat(year(start), '-Q', quarter(start)) AS batch", "* EXCEPT (start)"
    )


def _collect_batches(touched_months: DataFrame) -> list[Row]:
    """Collect the pending quarters in watermark order. Only four rows per year reach the driver."""
    aggregates = exprs(
        "sum(orders) AS delta_orders",
        "count(DISTINCT customer_id) AS touched_customers",
        "max(latest_load) AS watermark",
    )
    return sorted(
        touched_months.groupBy("batch").agg(*aggregates).collect(),
        key=lambda batch: batch.watermark,
    )


def _apply_batches(
    store: Store, orders: DataFrame, customers: DataFrame, touched_months: DataFrame
) -> Iterator[tuple[Row, RowChanges]]:
    """Publish the batches in order. While one is written, the next is recomputed in an unpublished draft."""
    lookahead_draft = store.draft()

    def recompute_batch(batch: Row | None) -> RecomputedMonths | None:
        if batch is None:
            return None
        ready_orders = orders.filter(f"ready <= {batch.watermark}L")
        ensure_counts(lookahead_draft, ready_orders)
        return recompute_months(
            lookahead_draft,
            touched_months.filter(f"batch = '{batch.batch}'"),
            ready_orders,
            customers,
        )

    batches = [*_collect_batches(touched_months), None]
    recomputed = recompute_batch(batches[0])
    for batch, next_batch in pairwise(batches):
        draft = store.draft()
        draft.tables[CRAFTSMAN_COUNTS.name] = lookahead_draft.tables[
            CRAFTSMAN_COUNTS.name
        ]
        publish = partial(
            _publish_batch, draft, recomputed, from_micros(batch.watermark)
        )
        row_changes, recomputed = run_together(
            store.spark, [publish, partial(recompute_batch, next_batch)]
        )
        yield batch, row_changes


def _publish_batch(
    draft: Draft, recomputed: RecomputedMonths, watermark: datetime
) -> RowChanges:
    """Write a batch's recomputed months and publish them together with its watermark."""
    draft.drop(TOUCHED_MONTHS)
    with scratch_scope(draft.spark):
        write_rows = partial(revise_mart, draft, recomputed)
        row_changes, _ = run_together(
            draft.spark, [write_rows, partial(log_watermark, draft, watermark)]
        )
    draft.publish()
    return row_changes
