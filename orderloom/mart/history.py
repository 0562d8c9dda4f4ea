"""Audit reports on published mart versions: update results, change feeds, drift and control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs
from orderloom.mart.changes import build_change_feed, build_customer_filter
from orderloom.mart.orders import OrderTables
from orderloom.mart.report import mart_rows
from orderloom.mart.writing import get_last_mart_id
from orderloom.schemas import LOAD_LOG, MART, TOUCHED_MONTHS
from orderloom.storage.store import Snapshot, Store, publish_table


def build_update_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the mart after one update, with the update's `action` and the new `watermark` on each row.

    All existing rows of a customer in the delta count as refreshed, even if their values did not change.
    """
    touched_customers = (
        after.read(TOUCHED_MONTHS)
        .selectExpr("customer_id", "true AS touched")
        .distinct()
    )
    action = f"CASE WHEN id > {get_last_mart_id(before)} THEN 'inserted' WHEN touched THEN 'refreshed' ELSE 'kept' END"
    watermark = after.read_or_empty(LOAD_LOG).selectExpr("max(load_dttm)").scalar()
    mart = after.read(MART).join(touched_customers, "customer_id", "left")
    return mart.select(
        *exprs(*MART.columns, f"{action} AS action"), watermark.alias("watermark")
    )


def build_backfill_report(
    after: Snapshot, first_period: str, last_period: str
) -> DataFrame:
    """Return the mart after a backfill, with a `rebuilt` flag marking rows in the backfilled periods."""
    mart = after.read(MART)
    return mart.withColumn(
        "rebuilt", mart.report_period.between(first_period, last_period)
    )


def publish_change_feed(
    store: Store, since_version: int | None = None, output: str | None = None
) -> DataFrame:
    """Publish the mart's changes since `since_version`, which defaults to the previous version.

    If the versions are a single update apart, only the customers touched by that update are compared.
    """
    after = store.snapshot()
    before = store.snapshot(
        max(after.version - 1, 0) if since_version is None else since_version
    )
    row_filter = None
    if after.version == before.version + 1 and TOUCHED_MONTHS in after:
        row_filter = build_customer_filter(after.read(TOUCHED_MONTHS))
    return publish_table(
        "mart_changes",
        build_change_feed(
            before.read_or_empty(MART, row_filter), after.read(MART, row_filter)
        ),
        output,
    )


def drift(snapshot: Snapshot, tables: OrderTables) -> DataFrame:
    """Return the changes a full rebuild would make to the stored mart. The result is empty right after an update."""
    return build_change_feed(snapshot.read(MART), mart_rows(tables))


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return a single row of control totals for this snapshot of the mart and its load log."""
    load_log = snapshot.read_or_empty(LOAD_LOG).selectExpr("load_dttm AS logged")
    mart = snapshot.read(MART).select("customer_id", "count_order", "total_spent")
    return mart.unionByName(load_log, allowMissingColumns=True).selectExpr(
        "count(customer_id) AS mart_rows",
        "count(DISTINCT customer_id) AS customer_count",
        "coalesce(sum(count_order), 0) AS count_order",
        f"{sum_or_zero('total_spent')} AS total_spent",
        "count(logged) AS log_entries",
        "max(logged) AS watermark",
    )


def compute_column_totals(spark: SparkSession, table_name: str) -> DataFrame:
    """Profile a catalog table, returning each column's type, comment, non-null count and, if numeric, sum."""
    df = spark.table(table_name)
    agg_exprs, column_profiles = [], []
    for position, (field, description) in enumerate(
        zip(df.schema, spark.sql(f"DESCRIBE {table_name}").collect()), 1
    ):
        sum_expr = (
            f"sum(CAST({field.name} AS decimal(28,2)))"
            if isinstance(field.dataType, NumericType)
            else "NULL"
        )
        agg_exprs += (
            f"count({field.name}) AS count_{position}",
            f"CAST({sum_expr} AS decimal(38,2)) AS sum_{position}",
        )
        column_profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(description.data_type).alias("data_type"),
                F.lit(description.comment).cast("string").alias("comment"),
                *exprs(
                    f"count_{position} AS value_count", f"sum_{position} AS value_sum"
                ),
            )
        )
    return df.selectExpr(*agg_exprs).select(F.inline(F.array(*column_profiles)))
