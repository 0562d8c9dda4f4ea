"""Delta extraction: orders whose fact, customer or product row was loaded after the mart's watermark."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.functions.dates import (
    COMPLETION_DAYS,
    ORDER_MONTH,
    timestamp_literal,
    period_of,
)
from orderloom.functions.rows import exprs
from orderloom.mart.orders import LOAD_TIME_COLUMNS, READY_TIME, OrderTables
from orderloom.operators.joins import Lookup, bitmap_filter
from orderloom.operators.skew import is_small, materialize_if_large
from orderloom.schemas import CUSTOMER_DETAILS


def delta_orders(tables: OrderTables, watermark: datetime) -> DataFrame:
    """Return the delta orders with the schema of `OrderTables.joined`."""
    return (
        _prefilter_for_delta(tables, watermark)
        .joined()
        .filter(f"{READY_TIME} > {timestamp_literal(watermark)}")
    )


def extract_delta(
    tables: OrderTables, mart: DataFrame, watermark: datetime
) -> DataFrame:
    """Return one row per delta order, with `exist_customer_id` set if its customer is already in the mart.

    Customers are flagged before the join to orders, so multiple mart rows per customer cause no fan-out.
    """
    existing_customers = (
        mart.select("customer_id")
        .distinct()
        .selectExpr("customer_id", "customer_id AS exist_customer_id")
    )
    candidates = _prefilter_for_delta(tables, watermark)
    flagged_tables = replace(
        candidates,
        customers=candidates.customers.join(existing_customers, "customer_id", "left"),
    )
    orders = flagged_tables.joined().filter(
        f"{READY_TIME} > {timestamp_literal(watermark)}"
    )
    return orders.selectExpr(
        "order_id",
        "customer_id",
        *(column.name for column in CUSTOMER_DETAILS),
        "product_id",
        "product_price",
        "product_type",
        f"{COMPLETION_DAYS} AS diff_order_date",
        "order_status",
        "craftsman_id",
        f"{period_of('order_created_date')} AS report_period",
        "exist_customer_id",
        "load_dttm AS order_load_dttm",
        "customer_load_dttm",
        "product_load_dttm",
    )


def get_touched_months(tables: OrderTables, watermark: datetime) -> DataFrame:
    """Return the customer months that have an order in the delta."""
    months = delta_orders(tables, watermark).groupBy(
        *exprs("customer_id", f"{ORDER_MONTH} AS month")
    )
    return months.agg(
        *exprs("count(*) AS delta_orders", f"max({READY_TIME}) AS latest_load")
    )


def summarize_delta(tables: OrderTables, watermark: datetime) -> DataFrame:
    """Return a single row with the delta's order count, its latest load times and the next watermark."""
    return delta_orders(tables, watermark).selectExpr(
        f"{timestamp_literal(watermark)} AS watermark",
        "count(*) AS delta_orders",
        "max(load_dttm) AS max_order_load",
        "max(customer_load_dttm) AS max_customer_load",
        "max(product_load_dttm) AS max_product_load",
        f"coalesce(max({READY_TIME}), {timestamp_literal(watermark)}) AS next_watermark",
    )


def compute_refresh_scope(tables: OrderTables, watermark: datetime) -> DataFrame:
    """Return each touched customer's delta order counts by cause, and how much history an update must read."""
    is_new_order, is_new_customer, is_new_product = (
        f"{column} > {timestamp_literal(watermark)}" for column in LOAD_TIME_COLUMNS
    )
    monthly_aggs = exprs(
        "count(*) AS orders",
        f"count_if({is_new_order}) AS by_order",
        f"count_if({is_new_product}) AS by_product",
        f"count_if({is_new_order} OR {is_new_product}) AS by_either",
    )
    customer_aggs = exprs(
        *(
            f"sum({column}) AS {column}"
            for column in ("orders", "by_order", "by_product", "by_either")
        ),
        "count(month) AS months",
        "count(month) FILTER (WHERE by_either > 0) AS months_by_either",
    )
    months = (
        tables.priced()
        .groupBy(*exprs("customer_id", f"{ORDER_MONTH} AS month"))
        .agg(*monthly_aggs)
    )
    customer_load_times = tables.customers.selectExpr(
        "customer_id", "load_dttm AS customer_load_dttm"
    )
    customers = (
        months.groupBy("customer_id")
        .agg(*customer_aggs)
        .join(customer_load_times, "customer_id")
    )
    return customers.filter(f"{is_new_customer} OR by_either > 0").selectExpr(
        "customer_id",
        f"if({is_new_customer}, orders, by_either) AS delta_orders",
        "by_order",
        f"if({is_new_customer}, orders, 0) AS by_customer",
        "by_product",
        "orders AS total_orders",
        "months AS total_months",
        f"if({is_new_customer}, months, months_by_either) AS delta_months",
    )


def get_candidate_facts(tables: OrderTables, watermark: datetime) -> DataFrame:
    """Return the delta's facts, plus a few false positives, without shuffling the fact table.

    A predicate spanning three tables cannot be pushed below their join, so it is split and pushed down to
    each scan. Older facts are read only if a customer or product changed, and are bitmap-filtered by those ids.
    """
    is_new = f"load_dttm > {timestamp_literal(watermark)}"
    dimensions = {"customer_id": tables.customers, "product_id": tables.products}
    lookups = (
        Lookup(dimension.filter(is_new), [join_key])
        for join_key, dimension in dimensions.items()
    )
    changed_lookups = [lookup for lookup in lookups if not lookup.table.isEmpty()]
    new_facts = tables.facts.filter(is_new)
    return (
        new_facts.union(
            bitmap_filter(tables.facts.filter(f"NOT {is_new}"), *changed_lookups)
        )
        if changed_lookups
        else new_facts
    )


def _prefilter_for_delta(tables: OrderTables, watermark: datetime) -> OrderTables:
    """Drop rows that cannot be in the delta, when doing so avoids shuffling them."""
    if is_small(tables.customers) and is_small(tables.products):
        return tables
    facts = materialize_if_large(get_candidate_facts(tables, watermark))
    customers = bitmap_filter(tables.customers, Lookup(facts, ["customer_id"]))
    return OrderTables(
        facts, customers, bitmap_filter(tables.products, Lookup(facts, ["product_id"]))
    )
