"""Tests for validating and taking over a legacy mart built by another job. Its data errors are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from orderloom.cli import main
from orderloom.mart import history
from orderloom.mart.orders import read_order_tables
from orderloom.mart.queries import mart_drift_check
from orderloom.plans.mart_takeover import (
    REMOVED_ROWS,
    take_over_mart,
    build_takeover_report,
)
from orderloom.plans.mart_update import update_mart
from orderloom.schemas import LOAD_LOG, MART
from tests.comparing import assert_rows, collect_rows
from tests.marketplace import assign_order_ids, utc, write_tables
from tests.test_mart import APRIL, LATER_LOAD, LOAD_TIME

WAREHOUSE = {
    "d_customer": [{}, {"customer_id": 2}],
    "d_product": [{}],
    "f_order": assign_order_ids(
        {},
        APRIL | {"order_completion_date": date(2024, 4, 5)},
        LATER_LOAD | {"customer_id": 2},
    ),
}
OLD_MART = [
    {"id": 3},
    {"id": 20, "total_spent": Decimal(99)},
    {
        "id": 5,
        "report_period": "2024-04",
        "customer_email": "BO@EXAMPLE.TEST",
        "median_time_order_completed": None,
    },
    {"id": 6, "customer_id": 9},
]


@pytest.fixture
def left_behind(tmp_path) -> str:
    load_log = [{"id": 4}, {"id": 7, "load_dttm": utc(2024, 1, 1)}]
    return write_tables(
        tmp_path / "in", legacy_mart=OLD_MART, legacy_mart_log=load_log, **WAREHOUSE
    )


def test_drift_check_reports_each_finding_type_once(spark, left_behind):
    assert_rows(
        mart_drift_check(spark, left_behind),
        "customer_id stored_id finding differing_columns stored_total_spent built_total_spent pending",
        (1, 20, "duplicate", None, 99, 10, False),
        (1, 5, "changed", "customer_email,median_time_order_completed", 10, 10, False),
        (9, 6, "surplus", None, 10, None, False),
        (2, None, "missing", None, None, 10, True),
    )


def test_takeover_preserves_ids_is_idempotent_and_supports_updates(
    spark, store, left_behind, tmp_path
):
    assert (
        main(
            [
                "take-over-mart",
                "--old",
                left_behind,
                "--warehouse",
                left_behind,
                "--mart",
                store.root,
            ]
        )
        == 0
    )
    first_snapshot = store.snapshot()
    watermark = LATER_LOAD["load_dttm"]
    expected = [
        (3, 3, "kept", watermark),
        (5, 5, "corrected", watermark),
        (21, None, "inserted", watermark),
    ]
    assert_rows(
        build_takeover_report(first_snapshot),
        "id stored_id action watermark",
        *expected,
    )
    assert_rows(
        first_snapshot.read(REMOVED_ROWS),
        "id total_spent finding",
        (20, 99, "duplicate"),
        (6, 10, "surplus"),
    )
    assert_rows(
        first_snapshot.read(LOAD_LOG),
        "id load_dttm",
        (4, LOAD_TIME),
        (7, utc(2024, 1, 1)),
        (8, watermark),
    )

    second_snapshot = take_over_mart(
        first_snapshot.read(MART),
        first_snapshot.read(LOAD_LOG),
        read_order_tables(spark, left_behind),
        store,
    )
    assert all(
        collect_rows(second_snapshot.read(table))
        == collect_rows(first_snapshot.read(table))
        for table in (MART, LOAD_LOG)
    )

    new_order = APRIL | {"order_id": 4, "customer_id": 2, "load_dttm": utc(2024, 5, 1)}
    updated_warehouse = WAREHOUSE | {"f_order": [*WAREHOUSE["f_order"], new_order]}
    updated_tables = read_order_tables(
        spark, write_tables(tmp_path / "later", **updated_warehouse)
    )
    updated_snapshot = update_mart(updated_tables, store)
    assert_rows(updated_snapshot.read(MART), "id", (3,), (5,), (21,), (22,))
    assert_rows(history.drift(updated_snapshot, updated_tables), "customer_id")
