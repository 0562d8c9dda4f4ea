"""Streaming jobs that load source orders into the staging table.

Joins run per micro-batch so that each batch's skewed keys can be salted. A stateful join would
need to know the skewed keys before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.rows import all_not_null
from orderloom.functions.status import NORMALIZED_STATUS
from orderloom.operators.joins import Lookup, look_up, bitmap_filter
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import (
    EXT_ORDERS,
    SRC2_LISTINGS,
    SRC2_ORDERS,
    STAGING,
    declare_table,
)
from orderloom.sources.staging import ORDER_AND_PARTITION_KEY, LISTING_KEY
from orderloom.storage.store import Quarantine, Draft
from orderloom.streaming.feeds import deduplicate_across_batches
from orderloom.streaming.sink import StreamJob

ORDERS_WITHOUT_CUSTOMER = declare_table("orders_without_customer", *EXT_ORDERS.schema)
ARRIVED_LISTINGS = declare_table("arrived_listings", *SRC2_LISTINGS.schema)
ORDERS_AFTER_LISTING = declare_table("orders_after_their_listing", *SRC2_ORDERS.schema)
ORDERS_BEFORE_LISTING = declare_table(
    "orders_before_their_listing", *SRC2_ORDERS.schema
)


def stage_with_customers(orders: DataFrame, customers: DataFrame) -> StreamJob:
    """Build a job that joins new orders to a static customer table and appends them to the staging table."""
    customer_lookup = Lookup(
        customers.distinct().selectExpr("*", "true AS is_known"),
        ["customer_id"],
        "left",
    )
    status_expr = f"if(is_known, {NORMALIZED_STATUS}, order_status) AS order_status"

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        enriched = look_up(
            deduplicate_across_batches(draft, EXT_ORDERS.name, batch),
            customer_lookup,
            spread_by=ORDER_AND_PARTITION_KEY,
        )
        cleaned = enriched.selectExpr("* EXCEPT (order_status)", status_expr)
        draft.append(
            STAGING, cleaned, Quarantine(ORDERS_WITHOUT_CUSTOMER, "is_known IS NULL")
        )

    return StreamJob("stage_with_customers", orders, process_batch)


def stage_with_listings(orders: DataFrame, listings: DataFrame) -> StreamJob:
    """Build a job that appends every matching order-listing pair to the staging table, regardless of arrival order.

    New orders are joined to all listings received so far, and new listings to orders that were unmatched
    on arrival. Other earlier orders are read only when a known listing key arrives again with different values.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_orders, new_listings = (
            deduplicate_across_batches(
                draft,
                source_name,
                batch.select(f"{source_name}.*").filter(all_not_null(LISTING_KEY)),
            )
            for source_name in batch.columns
        )
        new_listings_lookup = Lookup(new_listings, LISTING_KEY)
        earlier_orders = bitmap_filter(
            draft.read_or_empty(ORDERS_BEFORE_LISTING), new_listings_lookup
        )
        relisted_keys = bitmap_filter(
            draft.read_or_empty(ARRIVED_LISTINGS), new_listings_lookup
        ).select(*LISTING_KEY)
        relisted_keys = materialize_if_large(
            relisted_keys.intersect(new_listings.select(*LISTING_KEY))
        )
        if not relisted_keys.isEmpty():
            previously_matched = bitmap_filter(
                draft.read(ORDERS_AFTER_LISTING), Lookup(relisted_keys, LISTING_KEY)
            )
            earlier_orders = earlier_orders.union(previously_matched)
        late_matches = look_up(
            earlier_orders,
            new_listings_lookup,
            spread_by=ORDER_AND_PARTITION_KEY,
            compute_once=True,
        )

        draft.append(ARRIVED_LISTINGS, new_listings)
        candidate_listings = materialize_if_large(
            bitmap_filter(draft.read(ARRIVED_LISTINGS), Lookup(new_orders, LISTING_KEY))
        )
        matched = look_up(
            new_orders,
            Lookup(candidate_listings, LISTING_KEY),
            spread_by=ORDER_AND_PARTITION_KEY,
        )
        draft.append(STAGING, matched.unionByName(late_matches))

        listing_key_lookup = Lookup(
            candidate_listings.selectExpr(*LISTING_KEY, "true AS is_listed").distinct(),
            LISTING_KEY,
            "left",
        )
        flagged_orders = look_up(
            new_orders, listing_key_lookup, spread_by=ORDER_AND_PARTITION_KEY
        )
        draft.append(
            ORDERS_AFTER_LISTING,
            flagged_orders,
            Quarantine(ORDERS_BEFORE_LISTING, "is_listed IS NULL"),
        )

    combined_stream = orders.selectExpr(f"struct(*) AS {SRC2_ORDERS.name}").unionByName(
        listings.selectExpr(f"struct(*) AS {SRC2_LISTINGS.name}"),
        allowMissingColumns=True,
    )
    return StreamJob("stage_with_listings", combined_stream, process_batch)
