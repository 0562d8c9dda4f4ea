"""Standalone load steps, each run against a folder of source and warehouse tables.

The input is never modified. Results are published to `output`, which defaults to a new scratch folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import BATCH_TIME
from orderloom.operators.numbering import max_id_subquery, with_new_ids
from orderloom.schemas import D_PRODUCT, F_ORDER, INCOMING_FACTS
from orderloom.sources.staging import union_source_rows, staged_rows
from orderloom.sources.tables import open_tables, read_tables
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import Store, publish_table
from orderloom.warehouse import dimensions, facts, repair
from orderloom.warehouse.dimensions import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    Dimension,
)
from orderloom.warehouse.entities import aggregate_variants


def dim_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct source candidates for all three dimensions, each with its latest order date.

    These are the rows from which a merge selects the latest candidate per natural key.
    """
    columns = [
        column
        for dimension in DIMENSIONS
        for column in (*dimension.key, *dimension.attributes)
    ]
    orders = union_source_rows(
        open_tables(spark, input_dir), [*columns, "order_created_date"]
    )
    return aggregate_variants(orders, "max(order_created_date) AS last_order_date")


def dim_craftsman_merge(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert the craftsman dimension with the latest source address and birthday for each name and email.

    Each row includes its `action` and `stored_id` (null for inserts). Orders with a null name or email are
    published to a separate skipped table.
    """
    return _merge_dimension(spark, input_dir, CRAFTSMAN, output, batch_time)


def dim_product_merge(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert the product dimension with the latest source type for each name, description and price.

    A price change creates a new row, so existing orders keep their original price. Each row includes its
    `action` and `stored_id` (null for inserts). Orders with a null name or price are published to a skipped table.
    """
    return _merge_dimension(spark, input_dir, PRODUCT, output, batch_time)


def dim_customer_merge(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert the customer dimension with the latest source address and birthday for each name and email.

    Each row includes its `action` and `stored_id` (null for inserts). Orders with a null name or email are
    published to a separate skipped table.
    """
    return _merge_dimension(spark, input_dir, CUSTOMER, output, batch_time)


def dim_key_assign(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign gapless, deterministic surrogate keys to products that are not yet in the dimension.

    Ids start after the largest existing id and are ordered by name, description and price. Unlike a database
    sequence, this assigns the same ids when a load is retried.
    """
    tables = open_tables(spark, input_dir)
    target = tables.read(D_PRODUCT)
    source_keys = (
        union_source_rows(tables, PRODUCT.key)
        .filter(PRODUCT.has_key)
        .select(*PRODUCT.key)
        .distinct()
    )
    new_keys = dimensions.find_new_candidates(source_keys, target, PRODUCT)
    return with_new_ids(
        new_keys, PRODUCT.id, max_id_subquery(PRODUCT.id, target), PRODUCT.key
    ).select(PRODUCT.id, *PRODUCT.key)


def fact_build(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve staged orders to the dimensions' current surrogate keys, and quarantine unresolved orders.

    The dimensions are not merged first. If a dimension has duplicate natural keys, the smallest id is used to
    avoid duplicating orders.
    """
    tables = open_tables(spark, input_dir)
    draft = Store(spark, output).draft()
    with scratch_scope(spark):
        orders = facts.build_facts_with_unresolved(
            staged_rows(tables),
            facts.build_surrogate_key_lookups(tables),
            compute_once=True,
        )
        draft.replace(INCOMING_FACTS, orders, facts.HELD_BACK_QUARANTINE)
    return draft.publish().read(INCOMING_FACTS)


def fact_merge(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert the fact table with completion dates, statuses and new orders from the sources.

    Orders are resolved as in `fact_build` and matched by product, craftsman, customer and creation date. Each row
    includes its `action` and `stored_order_id` (null for inserts).
    """
    tables = open_tables(spark, input_dir)
    target = tables.read(F_ORDER)
    draft = Store(spark, output).draft()
    with scratch_scope(spark):
        incoming = facts.build_facts(
            staged_rows(tables),
            facts.build_surrogate_key_lookups(tables),
            compute_once=True,
        )
        facts.write_merged_facts(
            draft,
            facts.merge_facts(
                target, incoming, batch_time, max_id_subquery("order_id", target)
            ),
        )
    return facts.read_latest_merge(draft.publish())


def fact_status_cleanup(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the spelling of the in-progress status in the fact table.

    `changed` flags the updated rows. Load times are preserved because the mart already treats all three spellings alike.
    """
    return publish_table(
        F_ORDER.name,
        facts.clean_statuses(*read_tables(spark, input_dir, F_ORDER)),
        output,
    )


def dim_duplicate_repair(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Deduplicate the dimensions by natural key and return the facts with updated foreign keys.

    The smallest id is kept. Facts that referenced a duplicate are flagged as `repointed` and get the batch time.
    The deduplicated dimensions are published with the facts.
    """
    snapshot = repair.repair_duplicates(
        open_tables(spark, input_dir), Store(spark, output), batch_time
    )
    return snapshot.read(repair.REPAIRED_FACTS)


def _merge_dimension(
    spark: SparkSession,
    input_dir: str,
    dimension: Dimension,
    output: str | None,
    batch_time: datetime,
) -> DataFrame:
    tables = open_tables(spark, input_dir)
    orders = union_source_rows(tables, dimension.staged_columns)
    target = tables.read(dimension.table)
    draft = Store(spark, output).draft()
    dimensions.load_dimension(
        draft,
        orders,
        target,
        dimension,
        batch_time,
        max_id_subquery(dimension.id, target),
    )
    stored_id_expr = f"if(action = 'inserted', NULL, {dimension.id}) AS stored_id"
    return (
        draft.publish()
        .read(dimension.merged_table)
        .selectExpr(*dimension.table.columns, stored_id_expr, "action")
    )
