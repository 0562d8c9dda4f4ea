"""Running aggregates and data quality metrics for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.dates import ORDER_MONTH, period_of, utc_date
from orderloom.functions.money import platform_earnings, sum_or_zero
from orderloom.functions.rows import exprs, alias_exprs
from orderloom.functions.status import NORMALIZED_STATUS, IS_NONSTANDARD
from orderloom.mart.orders import with_products
from orderloom.quality.source_checks import HAS_MISSING_VALUE
from orderloom.schemas import (
    BIGINT,
    DATE,
    TEXT,
    TOTAL,
    declare_table,
    nullable_field,
    required_field,
)
from orderloom.storage.store import Draft
from orderloom.streaming.feeds import deduplicate_across_batches
from orderloom.streaming.sink import StreamJob

DAILY_STATUS_COUNTS = declare_table(
    "daily_status_counts",
    required_field("load_date", DATE),
    nullable_field("order_status", TEXT),
    required_field("count_order", BIGINT),
    required_field("amount", TOTAL),
    required_field("platform_earnings", TOTAL),
)
SOURCE_QUALITY = declare_table(
    "source_quality",
    nullable_field("report_period", TEXT),
    required_field("row_count", BIGINT),
    required_field("rows_with_nulls", BIGINT),
    required_field("repeated_id_rows", BIGINT),
    required_field("nonstandard_statuses", BIGINT),
)


def count_daily_statuses(facts: DataFrame, products: DataFrame) -> StreamJob:
    """Add each batch of facts to the stored counts and amounts per load date and status.

    Prices are joined per batch so that hot product keys can be salted, which a stateful stream wouldn't allow.
    """
    group_keys = {"load_date": utc_date("load_dttm"), "order_status": NORMALIZED_STATUS}
    agg_exprs = exprs(
        "sum(count_order) AS count_order", f"{sum_or_zero('amount')} AS amount"
    )

    def update_totals(draft: Draft, batch_df: DataFrame) -> None:
        priced_df = with_products(batch_df, products, "left")
        increments_df = priced_df.selectExpr(
            *alias_exprs(group_keys), "1L AS count_order", "product_price AS amount"
        )
        existing_df = draft.read_or_empty(DAILY_STATUS_COUNTS).drop("platform_earnings")
        totals_df = (
            increments_df.union(existing_df).groupBy(*group_keys).agg(*agg_exprs)
        )
        earnings_expr = f"{platform_earnings('amount')} AS platform_earnings"
        draft.replace(DAILY_STATUS_COUNTS, totals_df.selectExpr("*", earnings_expr))

    return StreamJob("count_daily_statuses", facts, update_totals)


def watch_source_quality(orders: DataFrame) -> StreamJob:
    """Maintain a report of missing values, duplicate order ids and nonstandard statuses per order month.

    Every row adds 1 to the duplicate count, and the first occurrence of each id in a month subtracts 1.
    """
    period_expr = f"{period_of('order_created_date')} AS report_period"
    metric_cols = SOURCE_QUALITY.columns[1:]

    def update_metrics(draft: Draft, batch_df: DataFrame) -> None:
        ids_df = batch_df.selectExpr("order_id", f"{ORDER_MONTH} AS order_created_date")
        new_id_adjustments_df = deduplicate_across_batches(
            draft, "order_ids", ids_df
        ).selectExpr(period_expr, "0", "0", "-1", "0")
        increments_df = batch_df.selectExpr(
            period_expr,
            "1",
            f"if({HAS_MISSING_VALUE}, 1, 0)",
            "1",
            f"if({IS_NONSTANDARD}, 1, 0)",
        )
        combined_df = (
            draft.read_or_empty(SOURCE_QUALITY)
            .union(increments_df)
            .union(new_id_adjustments_df)
        )
        agg_exprs = exprs(*(f"sum({column}) AS {column}" for column in metric_cols))
        draft.replace(
            SOURCE_QUALITY, combined_df.groupBy("report_period").agg(*agg_exprs)
        )

    return StreamJob("watch_source_quality", orders, update_metrics)
