"""Control totals that reconcile orders from the sources through to the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ORDER_MONTH, period_of
from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import any_of, exprs, stack_expr
from orderloom.functions.status import status_to_stage
from orderloom.mart.orders import OrderTables
from orderloom.mart.report import REJECTED, build_customer_months
from orderloom.operators.joins import Lookup, look_up, union_labelled
from orderloom.sources.staging import (
    ORDER_AND_PARTITION_KEY,
    IS_REJECTED,
    SOURCES,
    Source,
    union_source_rows,
    project_with_fingerprint,
)
from orderloom.sources.tables import Tables


def count_source_row_outcomes(tables: Tables) -> DataFrame:
    """Count row outcomes per source: exported + multiplied = dropped + repeated + shared + rejected + fact rows.

    The first three counts come from the source tables' join keys, and the rest from the joined rows.
    Each is computed independently, so the equation is a real reconciliation check. Duplicates within a source
    count as repeated; each distinct row is either shared with an earlier source, rejected, or loaded as a fact.
    """
    source_rows = union_source_rows(tables).selectExpr(
        "*", f"{IS_REJECTED} AS is_rejected"
    )
    fingerprinted = project_with_fingerprint(source_rows, ["source", "is_rejected"])
    source_counts = exprs(
        *(f"count_if(source = '{source.name}') AS {source.name}" for source in SOURCES)
    )
    deduplicated = fingerprinted.groupBy(*fingerprinted.drop("source").columns).agg(
        *source_counts
    )

    outcome_exprs = []
    for index, source in enumerate(SOURCES):
        is_shared = any_of(
            [
                "false",
                *(f"{earlier_source.name} > 0" for earlier_source in SOURCES[:index]),
            ]
        )
        conditions = (
            "true",
            is_shared,
            f"NOT {is_shared} AND is_rejected",
            f"NOT {is_shared} AND NOT is_rejected",
        )
        duplicate_count = f"coalesce(sum(greatest({source.name} - 1, 0)), 0)"
        outcome_exprs.append(
            [
                f"'{source.name}'",
                duplicate_count,
                *(
                    f"count_if({source.name} > 0 AND {condition})"
                    for condition in conditions
                ),
            ]
        )
    count_cols = [
        "repeated_rows",
        "distinct_rows",
        "shared_rows",
        "rejected_rows",
        "fact_rows",
    ]
    join_counts = union_labelled(
        "source",
        {source.name: _count_join_effects(tables, source) for source in SOURCES},
    )
    return join_counts.join(
        deduplicated.selectExpr(stack_expr(outcome_exprs, ["source", *count_cols])),
        "source",
    )


def _count_join_effects(tables: Tables, source: Source) -> DataFrame:
    """Return one row counting a source's exported orders, orders with no lookup match, and rows added by join fan-out."""
    lookups = [
        Lookup(
            tables.read(table)
            .distinct()
            .groupBy(*join_key)
            .agg(F.expr(f"count(*) AS {table.name}")),
            join_key,
            "left",
        )
        for table, join_key in source.lookups
    ]
    match_count = " * ".join(
        ["1L", *(f"coalesce({table.name}, 0)" for table, _ in source.lookups)]
    )
    return look_up(
        tables.read(source.orders), *lookups, spread_by=ORDER_AND_PARTITION_KEY
    ).selectExpr(
        "count(*) AS exported_rows",
        f"coalesce(sum(greatest({match_count} - 1, 0)), 0) AS multiplied_rows",
        f"count_if({match_count} = 0) AS dropped_rows",
    )


def count_status_transitions(matched_facts: DataFrame) -> DataFrame:
    """Count the stored orders that a merge would update, by old and new status, from the output of `match_facts`.

    A transition to an earlier stage usually means that a source exported a stale version of the order.
    """
    updated = matched_facts.filter(
        "old IS NOT NULL AND new IS NOT NULL AND NOT old <=> new"
    )
    is_reopened = (
        "old.order_completion_date IS NOT NULL AND new.order_completion_date IS NULL"
    )
    transitions = updated.groupBy(
        *exprs("old.order_status AS old_status", "new.order_status AS new_status")
    )
    transition_counts = transitions.agg(
        *exprs(
            "count(*) AS order_count",
            f"count_if({is_reopened}) AS completion_dates_lost",
        )
    )
    is_backward = f"coalesce({status_to_stage('new_status')} < {status_to_stage('old_status')}, false) AS is_backward"
    return transition_counts.selectExpr("*", is_backward)


def compute_mart_coverage(tables: OrderTables) -> DataFrame:
    """Break down each month's stored orders into orphaned (no customer or product), rejected and included in the mart."""
    fact_counts = tables.facts.groupBy(F.expr(f"{ORDER_MONTH} AS month")).agg(
        F.expr("count(*) AS facts")
    )
    customer_months = build_customer_months(
        tables.priced(), tables.customers
    ).selectExpr(
        "report_period",
        "count_order",
        "total_spent",
        f"{REJECTED.condition} AS is_rejected",
    )
    combined = customer_months.unionByName(
        fact_counts.selectExpr(f"{period_of('month')} AS report_period", "facts"),
        allowMissingColumns=True,
    )
    return combined.groupBy("report_period").agg(
        *exprs(
            "sum(facts) AS stored_orders",
            "sum(facts) - coalesce(sum(count_order), 0) AS orphan_orders",
            "sum(if(is_rejected, count_order, 0)) AS rejected_orders",
            "sum(if(NOT is_rejected, count_order, 0)) AS mart_orders",
            f"{sum_or_zero('if(is_rejected, total_spent, 0)')} AS rejected_amount",
            f"{sum_or_zero('if(NOT is_rejected, total_spent, 0)')} AS mart_amount",
        )
    )
