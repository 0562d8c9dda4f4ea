"""Incremental refresh of the mart rows affected by new or changed orders.

The median and top category cannot be updated from a delta, so each touched month is recomputed from
all its orders. No other orders are shuffled. The top craftsman is the same across a customer's months
and is derived from stored counts; when it changes, untouched months reuse their stored metrics.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderloom.functions.dates import ORDER_MONTH, period_of
from orderloom.functions.rows import comma_separated
from orderloom.mart.changes import (
    NON_DETAIL_COLUMNS,
    classify_changes,
    build_customer_filter,
    comparison_struct_expr,
    read_stored_months,
)
from orderloom.mart.favourites import (
    rebuild_counts,
    get_favourite_craftsmen,
    update_counts,
)
from orderloom.mart.orders import build_product_lookup, with_products
from orderloom.mart.report import (
    METRIC_COLUMNS,
    aggregate_monthly_metrics,
    select_report_columns,
)
from orderloom.mart.writing import RowChanges, write_changes
from orderloom.operators.joins import Lookup, join, look_up, bitmap_filter
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import CRAFTSMAN_COUNTS, MART
from orderloom.session import run_together
from orderloom.storage.store import Draft

_MONTH_KEY = ["customer_id", "month"]


class RecomputedMonths(NamedTuple):
    """Profiles (details and top craftsman) of the touched customers, and the metrics of their touched months."""

    profiles: DataFrame
    figures: DataFrame


def refresh_months(
    draft: Draft,
    touched: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame | None = None,
) -> RowChanges:
    """Refresh the mart incrementally, given the `customer_id` and `month` of every new or changed fact.

    Rows of touched customers missing from `customers` are removed. `touched` is read several
    times. Omit `products` if the facts already include the product columns.
    """
    return revise_mart(
        draft, recompute_months(draft, touched, facts, customers, products)
    )


def recompute_months(
    draft: Draft,
    touched: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame | None = None,
) -> RecomputedMonths:
    """Recompute the touched months and update the stored counts.

    This is the first step of `refresh_months`. It neither reads nor writes the mart.
    """
    touched_lookup = Lookup(
        touched.select(*_MONTH_KEY), _MONTH_KEY, "left_semi", null_safe=["month"]
    )
    # The bitmap filter keeps whole months, so its few false positives can be dropped after aggregation.
    orders = bitmap_filter(
        facts.selectExpr("*", f"{ORDER_MONTH} AS month"), touched_lookup
    )
    if products is not None:
        orders = materialize_if_large(
            look_up(
                orders,
                build_product_lookup(products),
                spread_by=["order_id"],
                compute_once=True,
            )
        )
    filter_touched = partial(join, lookup=touched_lookup)

    def update_counts_and_build_profiles() -> DataFrame:
        update_counts(
            draft,
            orders,
            lambda counts: bitmap_filter(counts, touched_lookup),
            filter_touched,
        )
        prefilter = build_customer_filter(touched, exactly=False)
        candidate_profiles = prefilter(customers).join(
            get_favourite_craftsmen(draft.read(CRAFTSMAN_COUNTS, prefilter)),
            "customer_id",
        )
        return materialize_if_large(
            touched.select("customer_id")
            .distinct()
            .join(candidate_profiles, "customer_id", "left")
        )

    def compute_metrics() -> DataFrame:
        return materialize_if_large(filter_touched(aggregate_monthly_metrics(orders)))

    return RecomputedMonths(
        *run_together(draft.spark, [update_counts_and_build_profiles, compute_metrics])
    )


def revise_mart(draft: Draft, recomputed: RecomputedMonths) -> RowChanges:
    """Write the months that were recomputed or whose top craftsman changed (second step of `refresh_months`)."""
    stored = read_stored_months(
        draft, build_customer_filter(recomputed.profiles, exactly=False)
    ).select(*NON_DETAIL_COLUMNS)
    return write_changes(
        draft,
        classify_changes(
            _pair_old_and_new(stored, recomputed.figures, recomputed.profiles)
        ),
    )


def ensure_counts(
    draft: Draft, facts: DataFrame, products: DataFrame | None = None
) -> None:
    """Backfill `CRAFTSMAN_COUNTS` from all orders if the mart was published without it."""
    if MART in draft and CRAFTSMAN_COUNTS not in draft:
        rebuild_counts(
            draft, facts if products is None else with_products(facts, products)
        )


def _pair_old_and_new(
    stored: DataFrame, recomputed: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the `old` and `new` values of each affected month for the customers in `profiles`.

    A month is affected if it was recomputed, its top craftsman changed, or its customer's profile is empty.
    Undated orders form their own month, with an empty string as `period` so that it works as a join key.
    """
    join_keys = ["customer_id", "period"]
    period_expr = "coalesce(report_period, '') AS period"
    old_rows = stored.selectExpr(
        "customer_id", period_expr, "id", f"{comparison_struct_expr(stored)} AS old"
    )
    new_metrics = recomputed.selectExpr(
        "customer_id",
        f"coalesce({period_of('month')}, '') AS period",
        f"struct(month, {comma_separated(METRIC_COLUMNS)}, typed_orders) AS figures",
    )
    months = old_rows.join(new_metrics, join_keys, "full").join(profiles, "customer_id")
    is_stale = "top_craftsman_id IS NULL OR old.top_craftsman_id <> top_craftsman_id"
    affected = months.filter(f"figures IS NOT NULL OR {is_stale}")
    old_metrics_expr = f"struct(date(old.report_period) AS month, {comma_separated(f'old.{name}' for name in METRIC_COLUMNS)}, 1L AS typed_orders)"
    current = affected.selectExpr(
        "id",
        "old",
        *profiles.columns,
        f"inline(array(coalesce(figures, {old_metrics_expr})))",
    )
    report_rows = select_report_columns(current, "id", "old")
    return report_rows.selectExpr(
        "id",
        "old",
        f"if(top_craftsman_id IS NULL, NULL, {comparison_struct_expr(report_rows)}) AS new",
    )
