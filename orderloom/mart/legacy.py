"""Reconciliation of a legacy mart, written by another job, against the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.functions.rows import exprs, comma_separated, names_where
from orderloom.mart.delta import delta_orders
from orderloom.mart.orders import OrderTables
from orderloom.mart.report import REPORT_COLUMNS
from orderloom.operators.joins import Lookup, look_up, matching
from orderloom.schemas import MART_KEY
from orderloom.storage.scratch import materialize

_REPORT_STRUCT = f"struct({comma_separated(REPORT_COLUMNS)})"


def find_discrepancies(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per discrepancy in a stored mart: its key, `stored_id`, `finding`, and `old` and `new` values.

    For each customer and month, every stored row except the one with the smallest id is a `duplicate`.
    The remaining row is `surplus` if no expected row matches its key, or `changed` if their values differ.
    An expected row with no stored match is `missing`.
    """
    deduplicated = stored.groupBy(*MART_KEY).agg(
        *exprs(
            "min(id) AS first_id",
            f"min_by({_REPORT_STRUCT}, id) AS old",
            "count(*) AS copies",
        )
    )
    joined = deduplicated.join(
        expected.selectExpr(*MART_KEY, f"{_REPORT_STRUCT} AS new"),
        list(MART_KEY),
        "full",
    )
    discrepancies = materialize(joined.filter("copies > 1 OR NOT old <=> new"))

    finding_expr = "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'surplus' ELSE 'changed' END AS finding"
    mismatches = discrepancies.filter("NOT old <=> new").selectExpr(
        *MART_KEY, "first_id AS stored_id", finding_expr, "old", "new"
    )
    duplicate_keys = Lookup(
        discrepancies.filter("copies > 1").select(*MART_KEY, "first_id", "new"),
        MART_KEY,
    )
    duplicates = matching(stored, duplicate_keys, spread_by=["id"]).filter(
        "id <> first_id"
    )
    return mismatches.union(
        duplicates.selectExpr(*MART_KEY, "id", "'duplicate'", _REPORT_STRUCT, "new")
    )


def build_drift_report(
    discrepancies: DataFrame, tables: OrderTables, watermark: datetime
) -> DataFrame:
    """Format `find_discrepancies` output, listing the differing columns and flagging customers with delta orders."""
    pending_customers = (
        delta_orders(tables, watermark)
        .selectExpr("customer_id", "true AS pending")
        .distinct()
    )
    differing_columns = names_where(
        {column: f"NOT old.{column} <=> new.{column}" for column in REPORT_COLUMNS}
    )
    flagged = look_up(
        discrepancies,
        Lookup(pending_customers, ["customer_id"], "left"),
        spread_by=["stored_id"],
        compute_once=True,
    )
    return flagged.selectExpr(
        *MART_KEY,
        "stored_id",
        "finding",
        f"if(finding = 'changed', {differing_columns}, NULL) AS differing_columns",
        "old.total_spent AS stored_total_spent",
        "new.total_spent AS built_total_spent",
        "coalesce(pending, false) AS pending",
    )
