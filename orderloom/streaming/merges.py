"""Incremental updates to the dimensions, the fact table and the mart from a stream.

Each job runs the batch logic on the keys affected by a micro-batch and writes only their rows.
Reads of existing orders and facts are pruned to the batch's month partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ORDER_MONTH
from orderloom.mart.orders import with_products
from orderloom.mart.refresh import refresh_months
from orderloom.operators.joins import INPUT_PARTITION_ID, Lookup, matching
from orderloom.operators.numbering import max_id_subquery
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import (
    F_ORDER,
    INCOMING_FACTS,
    PRICED_ORDERS,
    STAGING,
    TOUCHED_MONTHS,
)
from orderloom.sources.tables import Tables
from orderloom.storage.scratch import materialize
from orderloom.storage.store import Draft, get_partition_months
from orderloom.streaming.feeds import deduplicate_across_batches
from orderloom.streaming.sink import StreamJob
from orderloom.warehouse.dimensions import (
    Dimension,
    get_latest_candidates,
    merge_dimension,
)
from orderloom.warehouse.facts import (
    FACT_KEY,
    HELD_BACK_QUARANTINE,
    build_facts_with_unresolved,
    get_fact_upserts,
    clean_statuses,
    build_surrogate_key_lookups,
)

# Returns the load timestamp of a micro-batch.
Clock = Callable[[], datetime]
WALL_CLOCK: Clock = partial(datetime.now, timezone.utc)

ARRIVED_FACTS = replace(INCOMING_FACTS, month_from="order_created_date")
_LAST_FACT_ID = f"{F_ORDER.name}.last_id"


def merge_into_dimension(
    orders: DataFrame,
    initial_df: DataFrame,
    dimension: Dimension,
    clock: Clock = WALL_CLOCK,
) -> StreamJob:
    """Merge orders in the staging schema into a dimension seeded from `initial_df`.

    Streaming state holds the latest order per key, so a late-arriving order cannot restore a stale address.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        candidates_df = materialize(batch_df)
        candidate_lookup = dimension.by_key(candidates_df, "left_semi")
        existing_df = draft.read(
            dimension.table,
            only=lambda df: matching(df, candidate_lookup, spread_by=[dimension.id]),
        )
        max_id = max_id_subquery(
            dimension.id, draft.read_with_replaced(dimension.table)
        )
        merged_df = merge_dimension(
            materialize_if_large(existing_df), candidates_df, dimension, clock(), max_id
        )
        draft.upsert(dimension.table, merged_df.filter("action <> 'kept'"))

    name = f"merge_into_{dimension.table.name}"
    return StreamJob(
        name,
        get_latest_candidates(orders, dimension),
        merge_batch,
        "update",
        [(dimension.table, initial_df)],
    )


def merge_into_facts(
    orders: DataFrame, warehouse: Tables, clock: Clock = WALL_CLOCK
) -> StreamJob:
    """Merge orders in the staging schema into the warehouse's fact table, treating its dimensions as static.

    A new order can change how earlier orders with the same key match the existing facts. All resolved
    orders are therefore retained, and each key affected by a batch is rematched.
    """
    key_lookups = build_surrogate_key_lookups(warehouse)

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        resolved_df = build_facts_with_unresolved(
            deduplicate_across_batches(draft, STAGING.name, batch_df), key_lookups
        )
        appended_df = draft.append(ARRIVED_FACTS, resolved_df, HELD_BACK_QUARANTINE)
        affected_keys = Lookup(
            appended_df.select(*FACT_KEY).distinct(), FACT_KEY, "left_semi"
        )
        months = get_partition_months(ARRIVED_FACTS, appended_df)
        existing_df = draft.read(
            F_ORDER,
            lambda df: matching(df, affected_keys, spread_by=["order_id"]),
            months,
        )
        history_df = draft.read(ARRIVED_FACTS, months=months)
        incoming_df = matching(
            history_df, affected_keys, spread_by=["source_order_id", INPUT_PARTITION_ID]
        )
        if _LAST_FACT_ID not in draft.properties:
            update_max_id(draft, draft.read_with_replaced(F_ORDER))
        upserts_df = get_fact_upserts(
            materialize_if_large(existing_df),
            incoming_df,
            clock(),
            F.lit(draft.properties[_LAST_FACT_ID]),
        )
        draft.upsert(F_ORDER, upserts_df)
        update_max_id(draft, upserts_df)

    def update_max_id(draft: Draft, facts: DataFrame) -> None:
        max_id_expr = (
            f"greatest(max(order_id), {draft.properties.get(_LAST_FACT_ID, 0)})"
        )
        draft.properties[_LAST_FACT_ID] = facts.selectExpr(max_id_expr).first()[0]

    initial_tables = [(F_ORDER, clean_statuses(warehouse.read(F_ORDER)))]
    return StreamJob("merge_into_facts", orders, merge_batch, initial=initial_tables)


def refresh_mart(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> StreamJob:
    """Refresh the mart after each batch of new facts so that it matches a full rebuild over all facts so far.

    Each fact is joined to its product once, on arrival, and stored with the product type and price for later batches.
    """

    def refresh_from_batch(draft: Draft, batch_df: DataFrame) -> None:
        appended_df = draft.append(PRICED_ORDERS, with_products(batch_df, products))
        affected_months_df = materialize_if_large(
            appended_df.selectExpr("customer_id", f"{ORDER_MONTH} AS month").distinct()
        )
        refresh_months(
            draft,
            affected_months_df,
            draft.read(
                PRICED_ORDERS, months=get_partition_months(PRICED_ORDERS, appended_df)
            ),
            customers,
        )
        draft.drop(TOUCHED_MONTHS)

    return StreamJob("refresh_mart", facts, refresh_from_batch)
