"""Migrate a legacy mart written by another job, preserving the ids that downstream consumers rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs
from orderloom.mart.legacy import find_discrepancies
from orderloom.mart.load_log import get_current_watermark, log_watermark
from orderloom.mart.orders import OrderTables
from orderloom.mart.report import REJECTED
from orderloom.mart.writing import build_all_months, write_all_months
from orderloom.schemas import (
    BIGINT,
    LOAD_LOG,
    MART,
    MART_KEY,
    TEXT,
    TOUCHED_MONTHS,
    declare_table,
    nullable_field,
    required_field,
)
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import Quarantine, Snapshot, Store

REPAIRED_ROWS = declare_table(
    "mart_mended_rows",
    nullable_field("id", BIGINT, "The old mart's id; empty for a row that it lacked"),
    *(MART.schema[column] for column in MART_KEY),
    required_field("finding", TEXT, "What was wrong: changed or missing"),
)
REMOVED_ROWS = declare_table(
    "mart_removed_rows",
    *MART.schema,
    required_field("finding", TEXT, "Why: duplicate or surplus"),
)


def take_over_mart(
    legacy_mart: DataFrame, legacy_log: DataFrame, tables: OrderTables, store: Store
) -> Snapshot:
    """Publish a full rebuild in which each customer month keeps its smallest id from the legacy mart.

    New rows get ids above the legacy maximum. Legacy log entries are retained, and discrepancies are
    published as `REPAIRED_ROWS` and `REMOVED_ROWS`. Incremental updates can follow as after any build.
    """
    draft = store.draft()
    draft.drop(TOUCHED_MONTHS)
    draft.replace(LOAD_LOG, legacy_log.coalesce(1))
    (max_id,) = legacy_mart.selectExpr("greatest(max(id), 0)").first()
    legacy_ids = legacy_mart.groupBy(*MART_KEY).agg(F.expr("min(id) AS known_id"))
    with scratch_scope(store.spark):
        months = build_all_months(draft, tables).join(
            legacy_ids, list(MART_KEY), "left"
        )
        with_ids = months.selectExpr(
            "* EXCEPT (known_id)", f"if({REJECTED.condition}, NULL, known_id) AS id"
        )
        latest_load = write_all_months(draft, with_ids, max_id)
        discrepancies = find_discrepancies(legacy_mart, draft.read(MART))
        audit_rows = discrepancies.selectExpr(
            "stored_id AS id", "finding", "inline(array(coalesce(old, new)))"
        )
        draft.replace(
            REPAIRED_ROWS,
            audit_rows,
            Quarantine(REMOVED_ROWS, "finding IN ('duplicate', 'surplus')"),
        )
    if latest_load > get_current_watermark(draft):
        log_watermark(draft, latest_load)
    return draft.publish()


def build_takeover_report(snapshot: Snapshot) -> DataFrame:
    """Return the newly migrated mart with each row's `stored_id` and `action`, and the new `watermark`."""
    mart_with_findings = snapshot.read(MART).join(
        snapshot.read(REPAIRED_ROWS).drop("id"), list(MART_KEY), "left"
    )
    stored_id = "if(finding = 'missing', NULL, id) AS stored_id"
    action = "CASE finding WHEN 'missing' THEN 'inserted' WHEN 'changed' THEN 'corrected' ELSE 'kept' END AS action"
    watermark = snapshot.read(LOAD_LOG).selectExpr("max(load_dttm)").scalar()
    return mart_with_findings.select(
        *exprs(*MART.columns, stored_id, action), watermark.alias("watermark")
    )
