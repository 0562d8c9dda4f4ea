"""Change detection between two versions of the mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.functions.dates import ORDER_MONTH, timestamp_literal, period_of
from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs, comma_separated, all_not_null
from orderloom.mart.orders import OrderTables
from orderloom.mart.report import REPORT_COLUMNS
from orderloom.operators.joins import Lookup, join, bitmap_filter
from orderloom.schemas import CUSTOMER_DETAILS, MART, MART_KEY, MART_REJECTS
from orderloom.storage.store import RowFilter, Snapshot

CHANGE_TYPES = ("inserted", "changed", "removed")
# Metrics whose old and new values appear in the change feed.
FEED_COLUMNS = (
    "total_spent",
    "count_order",
    "top_product_category",
    "top_craftsman_id",
)
_CUSTOMER_DETAIL_COLUMNS = [column.name for column in CUSTOMER_DETAILS]
_COMPARED_COLUMNS = [*REPORT_COLUMNS, "null_columns"]
# Stored columns excluding the customer details, which account for most of a row's size.
NON_DETAIL_COLUMNS = (
    "id",
    *(column for column in _COMPARED_COLUMNS if column not in _CUSTOMER_DETAIL_COLUMNS),
)


def build_customer_filter(customers: DataFrame, exactly: bool = True) -> RowFilter:
    """Build a filter for the given `customer_id` values that drops most other rows before any shuffle.

    `exactly` adds a semi join to remove false positives. Use it only on tables with few rows per
    customer, such as the mart.
    """
    customer_lookup = Lookup(
        customers.select("customer_id"), ["customer_id"], "left_semi"
    )
    return lambda df: (
        join(bitmap_filter(df, customer_lookup), customer_lookup)
        if exactly
        else bitmap_filter(df, customer_lookup)
    )


def read_stored_months(
    snapshot: Snapshot, row_filter: RowFilter | None = None
) -> DataFrame:
    """Read the union of accepted and rejected mart rows, as produced by `report.build_customer_months`."""
    accepted = _mark_accepted(snapshot.read_or_empty(MART, row_filter))
    return accepted.unionByName(
        snapshot.read_or_empty(MART_REJECTS, row_filter), allowMissingColumns=True
    )


def comparison_struct_expr(months: DataFrame) -> str:
    """Return a SQL struct expression of the compared columns, with typed nulls for any that are missing."""
    null_exprs = {
        column.name: f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in MART.schema
    }
    return f"struct({comma_separated(column if column in months.columns else null_exprs[column] for column in _COMPARED_COLUMNS)})"


def diff_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two sets of customer months and label their differences with `classify_changes`."""
    key_exprs = ["customer_id", "coalesce(report_period, '') AS period"]
    old = before.selectExpr(
        *key_exprs, "id", f"{comparison_struct_expr(before)} AS old"
    )
    new = after.selectExpr(*key_exprs, f"{comparison_struct_expr(after)} AS new")
    return classify_changes(old.join(new, ["customer_id", "period"], "full"))


def classify_changes(months: DataFrame) -> DataFrame:
    """Return the months where `old` and `new` differ, with their stored `id`, `latest` values and `change_type`.

    A month that moves between the mart and its rejects is removed from one and inserted into the other.
    A stored month passed with only `NON_DETAIL_COLUMNS` always counts as changed.
    """
    acceptance_changed = "(old.null_columns = '') <> (new.null_columns = '')"
    exploded = months.filter("NOT old <=> new").selectExpr(
        "id",
        "old",
        "new",
        f"explode(if({acceptance_changed}, array('out', 'in'), array('stay'))) AS step",
    )
    change_rows = exploded.selectExpr(
        "if(step = 'in', NULL, id) AS id",
        "if(step = 'in', NULL, old) AS old",
        "if(step = 'out', NULL, new) AS new",
    )
    change_type = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return change_rows.selectExpr(
        "*", "coalesce(new, old) AS latest", f"{change_type} AS change_type"
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per mart row that was inserted, removed or changed in any column other than `id`."""
    return diff_months(_mark_accepted(before), _mark_accepted(after)).selectExpr(
        *(f"latest.{column}" for column in MART_KEY),
        "change_type",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in FEED_COLUMNS
            for side in ("old", "new")
        ),
    )


def compute_restatements(tables: OrderTables, watermark: datetime) -> DataFrame:
    """Return the mart totals of each month that gained orders, and the portion missing as of the watermark.

    A single aggregation of the orders yields both the current and the as-of metrics.
    """
    loaded_by_watermark = (
        f"greatest(load_dttm, product_load_dttm) <= {timestamp_literal(watermark)}"
    )
    monthly_aggs = {
        "orders": "count(*)",
        "spent": "sum(product_price)",
        "typed": "count(product_type)",
    }
    orders = tables.priced().filter("order_created_date IS NOT NULL")
    months = orders.groupBy(*exprs("customer_id", f"{ORDER_MONTH} AS month")).agg(
        *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in monthly_aggs.items())),
        *exprs(
            *(
                f"{agg_expr} FILTER (WHERE {loaded_by_watermark}) AS early_{name}"
                for name, agg_expr in monthly_aggs.items()
            )
        ),
    )
    valid_customers = tables.customers.filter(
        all_not_null(_CUSTOMER_DETAIL_COLUMNS)
    ).select("customer_id", "load_dttm")
    accepted = months.filter("spent IS NOT NULL AND typed > 0").join(
        valid_customers, "customer_id"
    )
    was_accepted = f"load_dttm <= {timestamp_literal(watermark)} AND early_spent IS NOT NULL AND early_typed > 0"
    period_aggs = exprs(
        "sum(orders) AS count_order",
        f"{sum_or_zero('spent')} AS total_spent",
        f"count_if(orders > if({was_accepted}, early_orders, 0)) AS pending_customers",
        f"sum(orders - if({was_accepted}, early_orders, 0)) AS pending_orders",
        sum_or_zero(f"spent - if({was_accepted}, early_spent, 0)")
        + " AS pending_amount",
    )
    return (
        accepted.groupBy(*exprs(f"{period_of('month')} AS report_period"))
        .agg(*period_aggs)
        .filter("pending_orders > 0")
    )


def _mark_accepted(mart: DataFrame) -> DataFrame:
    return mart.selectExpr("*", "'' AS null_columns")
