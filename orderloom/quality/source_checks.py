"""Data quality checks on the raw source tables, before any joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import (
    any_null,
    exprs,
    all_not_null,
    null_column_names,
    stack_expr,
)
from orderloom.functions.status import (
    NORMALIZED_STATUS,
    IS_NONSTANDARD,
    status_to_stage,
    stage_to_status,
)
from orderloom.operators.joins import union_all
from orderloom.schemas import TEXT
from orderloom.sources.staging import project_with_fingerprint

# Columns that a new source is expected to populate.
EXPECTED_NON_NULL_COLUMNS = (
    "craftsman_id",
    "craftsman_birthday",
    "craftsman_address",
    "craftsman_email",
    "product_id",
    "product_price",
    "product_name",
    "order_created_date",
    "order_status",
    "customer_id",
)
HAS_MISSING_VALUE = any_null(EXPECTED_NON_NULL_COLUMNS)

# Audit checks as aggregate expressions, grouped by input grain: row, order ID, repeat purchase and customer.
_ROW_CHECKS = {
    **{
        f"null_{column}": f"count_if({column} IS NULL)"
        for column in EXPECTED_NON_NULL_COLUMNS
    },
    "rows_with_nulls": f"count_if({HAS_MISSING_VALUE})",
    "nonstandard_statuses": f"count_if({IS_NONSTANDARD})",
}
_ORDER_ID_CHECKS = {"repeated_order_ids": "count_if(row_count > 1)"}
_PURCHASE_CHECKS = {"repeated_customer_products": "count(*)"}
_CUSTOMER_CHECKS = {
    "returning_customers": "count_if(has_returned)",
    "unknown_customers": "coalesce(sum(row_count) FILTER (WHERE known IS NULL), 0)",
}
AUDIT_CHECKS = (*_ROW_CHECKS, *_ORDER_ID_CHECKS, *_PURCHASE_CHECKS, *_CUSTOMER_CHECKS)


def audit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Run the checks a source should pass before its first load and return the number of findings per check."""
    known_customers = customers.selectExpr("customer_id", "true AS known").distinct()
    agg_exprs = exprs(
        "count(*) AS row_count", "min(order_id) < max(order_id) AS has_returned"
    )
    customer_stats = (
        orders.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(*agg_exprs)
    )
    return union_all(
        [
            _evaluate_checks(orders, _ROW_CHECKS),
            _evaluate_checks(
                _count_rows_by_key(orders, ["order_id"]), _ORDER_ID_CHECKS
            ),
            _evaluate_checks(find_repeat_purchases(orders), _PURCHASE_CHECKS),
            _evaluate_checks(
                customer_stats.join(known_customers, "customer_id", "left"),
                _CUSTOMER_CHECKS,
            ),
        ]
    )


def find_null_rows(orders: DataFrame) -> DataFrame:
    return orders.filter(HAS_MISSING_VALUE).selectExpr(
        "*", f"{null_column_names(EXPECTED_NON_NULL_COLUMNS)} AS null_columns"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls and blank strings (empty or only spaces) in each column, in a single pass."""
    count_exprs = [
        f"count_if({name} IS NULL) AS nulls_{name}" for name in df.columns
    ] + [
        (
            f"count_if(trim({field.name}) = '') AS blanks_{field.name}"
            if field.dataType == TEXT
            else f"0L AS blanks_{field.name}"
        )
        for field in df.schema
    ]
    stack_rows = (
        (f"'{name}'", "all_rows", f"nulls_{name}", f"blanks_{name}")
        for name in df.columns
    )
    return df.selectExpr("count(*) AS all_rows", *count_exprs).selectExpr(
        stack_expr(
            stack_rows, ["column_name", "row_count", "null_count", "blank_count"]
        )
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Find duplicate order IDs. A `version_count` of 1 means exact duplicates; more means conflicting rows."""
    fingerprinted = project_with_fingerprint(orders, ["order_id"])
    versions_by_id = _count_rows_by_key(fingerprinted, fingerprinted.columns).groupBy(
        "order_id"
    )
    return versions_by_id.agg(
        *exprs("sum(row_count) AS row_count", "count(*) AS version_count")
    ).filter("row_count > 1")


def find_outdated_versions(orders: DataFrame) -> DataFrame:
    """Find orders exported at multiple status stages. Each version loads as a fact, double-counting the amount."""
    key_columns = [
        "order_id",
        "craftsman_id",
        "product_id",
        "customer_id",
        "order_created_date",
    ]
    order_stages = orders.selectExpr(
        *key_columns, f"{status_to_stage(NORMALIZED_STATUS)} AS stage"
    )
    stage_ranges = order_stages.groupBy(*key_columns).agg(
        *exprs("min(stage) AS earliest", "max(stage) AS latest")
    )
    status_exprs = (
        f"{stage_to_status(bound)} AS {bound}_status"
        for bound in ("earliest", "latest")
    )
    return stage_ranges.filter("earliest < latest").selectExpr(
        *key_columns, *status_exprs
    )


def find_repeat_purchases(orders: DataFrame) -> DataFrame:
    """Find customer-product pairs with multiple rows. An `order_count` of 1 means a single duplicated order."""
    key_columns = ["customer_id", "product_id"]
    agg_exprs = exprs(
        "count(*) AS row_count",
        "count(DISTINCT order_id) AS order_count",
        "min(order_created_date) AS first_date",
        "max(order_created_date) AS last_date",
    )
    return (
        orders.filter(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(*agg_exprs)
        .filter("row_count > 1")
    )


def compute_order_count_distribution(orders: DataFrame) -> DataFrame:
    """Compute a histogram of orders per customer for each `source`.

    n orders yield fewer than sqrt(2n) distinct order counts, which bounds the window partition size.
    """
    by_customer = orders.filter("customer_id IS NOT NULL").groupBy(
        "source", "customer_id"
    )
    by_order_count = by_customer.agg(
        F.expr("count(DISTINCT order_id) AS order_count")
    ).groupBy("source", "order_count")
    share_expr = "customer_count / sum(customer_count) OVER (PARTITION BY source) AS customer_share"
    return by_order_count.agg(F.expr("count(*) AS customer_count")).selectExpr(
        "*", share_expr
    )


def count_join_losses(
    orders: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row counting the orders a join would drop, keep or fan out. Only per-key counts are joined."""
    match_counts = (
        lookup.distinct().groupBy(*join_keys).agg(F.expr("count(*) AS matches"))
    )
    outcome_conditions = {
        "order_rows": "true",
        "null_key": any_null(join_keys),
        "unmatched": f"{all_not_null(join_keys)} AND matches IS NULL",
        "matched_once": "matches = 1",
        "multiplied": "matches > 1",
    }
    total_exprs = (
        f"coalesce(sum(row_count) FILTER (WHERE {condition}), 0) AS {name}"
        for name, condition in outcome_conditions.items()
    )
    return (
        _count_rows_by_key(orders, join_keys)
        .join(match_counts, list(join_keys), "left")
        .selectExpr(*total_exprs)
    )


def _count_rows_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*exprs(*key_columns)).agg(F.expr("count(*) AS row_count"))


def _evaluate_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    totals = df.selectExpr(
        *(f"{check_expr} AS {name}" for name, check_expr in checks.items())
    )
    return totals.selectExpr(
        stack_expr(((f"'{name}'", name) for name in checks), ["check_name", "found"])
    )
