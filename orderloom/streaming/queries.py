"""Entry points that replay each streaming job over a directory of historical tables and return its final table.

The input is never modified. Tables and checkpoints are written to `output`, by default a new scratch directory.
Rerunning a job with the same `output` resumes it from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.rows import comma_separated
from orderloom.schemas import (
    D_CUSTOMER,
    D_PRODUCT,
    EXT_ORDERS,
    F_ORDER,
    MART,
    SRC1_ORDERS,
    STAGING,
    Table,
)
from orderloom.sources.staging import EXT, SRC2
from orderloom.sources.tables import open_tables, read_tables
from orderloom.storage.store import Store
from orderloom.streaming import merges, monitors, staging
from orderloom.streaming.replay import replay
from orderloom.warehouse.dimensions import CUSTOMER
from orderloom.warehouse.facts import clean_statuses


def stream_new_source_ingest(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the newest source's orders as they arrive: join customers, deduplicate and normalize statuses.

    Orders with an unknown customer are quarantined in a separate table.
    """
    orders, customers = read_tables(spark, input_dir, *EXT.tables)
    snapshot = replay(
        Store(spark, output),
        lambda stream: staging.stage_with_customers(stream, customers),
        orders,
    )
    return snapshot.read_or_empty(STAGING)


def stream_source_halves_join(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the second source's orders with their listings, joining the two streams.

    Unmatched rows on either side are retained indefinitely, so the result matches the batch join.
    """
    snapshot = replay(
        Store(spark, output),
        staging.stage_with_listings,
        *read_tables(spark, input_dir, *SRC2.tables),
    )
    return snapshot.read_or_empty(STAGING)


def stream_dim_customer_merge(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the first source's order stream into the customer dimension and return it with each row's net change.

    Each customer ends up with the address and birthday from their latest order, regardless of arrival order.
    """
    orders, before_df = read_tables(spark, input_dir, SRC1_ORDERS, D_CUSTOMER)
    snapshot = replay(
        Store(spark, output),
        lambda stream: merges.merge_into_dimension(stream, before_df, CUSTOMER),
        orders.select(*CUSTOMER.staged_columns),
    )
    return _compute_net_changes(
        before_df,
        snapshot.read(D_CUSTOMER),
        D_CUSTOMER,
        CUSTOMER.attributes,
        "stored_id",
    )


def stream_fact_merge(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the first source's order stream into the fact table and return it with each row's net change.

    The result matches a single batch merge of the same orders. Unresolved orders go to the held-back table.
    """
    tables = open_tables(spark, input_dir)
    orders = tables.read(SRC1_ORDERS)
    before_df = clean_statuses(tables.read(F_ORDER))
    snapshot = replay(
        Store(spark, output),
        lambda stream: merges.merge_into_facts(stream, tables),
        orders,
    )
    compare_cols = ["order_completion_date", "order_status"]
    return _compute_net_changes(
        before_df, snapshot.read(F_ORDER), F_ORDER, compare_cols, "stored_order_id"
    )


def stream_mart_refresh(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Build the customer mart incrementally from a stream of facts.

    After each batch it matches a full rebuild over the facts so far, so a late order still counts in its own month.
    """
    facts, customers, products = read_tables(
        spark, input_dir, F_ORDER, D_CUSTOMER, D_PRODUCT
    )
    snapshot = replay(
        Store(spark, output),
        lambda stream: merges.refresh_mart(stream, customers, products),
        facts,
    )
    return snapshot.read_or_empty(MART)


def stream_daily_status_counts(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate order counts and amounts per load date and status from a stream of facts.

    This gives running totals of the loaded data. Dates are never finalized, so late facts are always included.
    """
    facts, products = read_tables(spark, input_dir, F_ORDER, D_PRODUCT)
    snapshot = replay(
        Store(spark, output),
        lambda stream: monitors.count_daily_statuses(stream, products),
        facts,
    )
    return snapshot.read_or_empty(monitors.DAILY_STATUS_COUNTS)


def stream_new_source_checks(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing values, duplicate ids and nonstandard statuses per order month in the newest source's stream.

    The report is published after each batch, so data quality regressions are visible immediately.
    """
    snapshot = replay(
        Store(spark, output),
        monitors.watch_source_quality,
        *read_tables(spark, input_dir, EXT_ORDERS),
    )
    return snapshot.read_or_empty(monitors.SOURCE_QUALITY)


def _compute_net_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    table: Table,
    compare_cols: Sequence[str],
    stored_id_col: str,
) -> DataFrame:
    """Return a table's final rows with their previous id, if any, and their net `action` across all batches."""
    (key,) = table.key
    values_expr = f"struct({comma_separated(compare_cols)})"
    return after_df.join(
        before_df.selectExpr(key, f"{values_expr} AS earlier"), key, "left"
    ).selectExpr(
        *(column for column in table.columns if column != "load_dttm"),
        f"if(earlier IS NULL, NULL, {key}) AS {stored_id_col}",
        f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier <=> {values_expr} THEN 'kept' ELSE 'updated' END AS action",
    )
