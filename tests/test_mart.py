"""Tests that mart metrics are correct and that any sequence of incremental updates matches a full build."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from threading import Semaphore

import pytest

from orderloom.mart import history
from orderloom.mart.delta import extract_delta
from orderloom.mart.load_log import INITIAL_WATERMARK, get_current_watermark
from orderloom.mart.orders import OrderTables, read_order_tables
from orderloom.mart.report import REPORT_COLUMNS, mart_rows, rejected_rows
from orderloom.plans import mart_catch_up
from orderloom.plans.mart_update import (
    advance_watermark,
    backfill_months,
    build_mart,
    prepare_update,
    update_mart,
)
from orderloom.schemas import (
    CRAFTSMAN_COUNTS,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    LOAD_LOG,
    MART,
    MART_REJECTS,
)
from orderloom.session import temporary_settings
from orderloom.sources.tables import open_tables
from orderloom.statements import statement
from orderloom.storage import store as store_module
from orderloom.storage import upkeep
from orderloom.storage.store import Store
from orderloom.warehouse.repair import repair_duplicates
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.conftest import large_data_paths
from tests.marketplace import (
    MICROSECOND,
    DEFAULT_ROW,
    generate_edge_case_tables,
    make_df,
    assign_order_ids,
    utc,
    write_tables,
)

LOAD_TIME = DEFAULT_ROW["load_dttm"]
LATER_LOAD = {"load_dttm": LOAD_TIME + MICROSECOND}
APRIL = {"order_created_date": date(2024, 4, 1)}


def warehouse(spark, *orders, customers=({},), products=({},)) -> OrderTables:
    """Build test warehouse tables, assigning order and product ids sequentially from 1."""
    products = [
        {"product_id": product_id, **product}
        for product_id, product in enumerate(products, 1)
    ]
    return OrderTables(
        make_df(spark, F_ORDER, *assign_order_ids(*orders)),
        make_df(spark, D_CUSTOMER, *customers),
        make_df(spark, D_PRODUCT, *products),
    )


def priced(*prices: str | None) -> list[dict]:
    return [{"product_price": price and Decimal(price)} for price in prices]


def taking(days: int | None) -> dict:
    return {
        "order_completion_date": (
            None
            if days is None
            else DEFAULT_ROW["order_created_date"] + timedelta(days)
        )
    }


def get_mart_ids(snapshot) -> dict:
    return {
        row[1:]: row[0]
        for row in collect_rows(
            snapshot.read(MART), "id", "customer_id", "report_period"
        )
    }


@pytest.mark.parametrize("sign", ["", "-"])
def test_amounts_ignore_null_prices_and_round_half_away_from_zero(spark, sign):
    orders = [{"product_id": product_id} for product_id in (1, 2, 3)]
    mart_df = mart_rows(
        warehouse(spark, *orders, products=priced(f"{sign}0.02", f"{sign}0.03", None))
    )
    amounts = (Decimal(f"{sign}{amount}") for amount in ("0.05", "0.01", "0.03"))
    assert_rows(
        mart_df,
        "total_spent platform_earnings avg_order_price count_order",
        (*amounts, 3),
    )


def test_median_interpolates_and_ignores_incomplete_orders(spark):
    mart_df = mart_rows(
        warehouse(spark, *map(taking, [-4, 1, 2, 30, None]), APRIL | taking(None))
    )
    assert_rows(
        mart_df,
        "report_period median_time_order_completed",
        ("2024-03", Decimal("1.5")),
        ("2024-04", None),
    )


def test_ties_resolve_to_smallest_category_and_craftsman(spark):
    products = [
        {"product_type": "toys"},
        {"product_type": "Wood"},
        {"product_type": None},
    ]
    orders = [
        {"product_id": product_id, "craftsman_id": craftsman_id}
        for product_id, craftsman_id in [(1, 8), (2, 8), (3, 7), (3, 7)]
    ]
    mart_df = mart_rows(warehouse(spark, *orders, products=products))
    assert_rows(
        mart_df, "top_product_category top_craftsman_id count_order", ("Wood", 7, 4)
    )


def test_null_status_counts_as_neither_done_nor_not_done(spark):
    statuses = ["in-progress", "in progress", "in_progress", "done", "Done", None]
    mart_df = mart_rows(
        warehouse(spark, *({"order_status": status} for status in statuses))
    )
    assert_rows(
        mart_df,
        "count_order count_order_in_progress count_order_done count_order_not_done",
        (6, 3, 1, 4),
    )


def test_rows_with_null_required_columns_are_rejected_with_reason(spark):
    tables = warehouse(
        spark, {}, {"order_created_date": None}, products=[{"product_type": None}]
    )
    reasons = [
        ("2024-03", "top_product_category"),
        (None, "top_product_category,report_period"),
    ]
    assert_rows(rejected_rows(tables), "report_period null_columns", *reasons)
    assert_rows(mart_rows(tables), "customer_id")


def test_delta_does_not_duplicate_orders_for_customers_with_multiple_months(spark):
    tables = warehouse(
        spark,
        {},
        APRIL,
        LATER_LOAD,
        {"customer_id": 2},
        customers=[{}, LATER_LOAD | {"customer_id": 2}],
    )
    delta_df = extract_delta(tables, mart_rows(tables.as_of(LOAD_TIME)), LOAD_TIME)
    assert_rows(delta_df, "order_id exist_customer_id", (3, 1), (4, None))


def test_build_writes_declared_types_comments_and_first_watermark(spark, store):
    snapshot = build_mart(warehouse(spark, {}, products=[LATER_LOAD]), store)
    parquet_schema = spark.read.parquet(*snapshot.read(MART).inputFiles()).schema
    assert len(MART.schema) == 19
    for field in MART.schema:
        assert parquet_schema[field.name].dataType == field.dataType
        assert (
            parquet_schema[field.name].metadata["comment"] == field.metadata["comment"]
        )
    assert_rows(snapshot.read(LOAD_LOG), "id load_dttm", (1, LATER_LOAD["load_dttm"]))


def test_build_on_large_tables_without_matching_orders_produces_empty_mart(
    spark, store, as_if_large
):
    snapshot = build_mart(warehouse(spark, {"product_id": 9}), store)
    assert_rows(
        history.compute_control_totals(snapshot),
        "mart_rows log_entries watermark",
        (0, 1, INITIAL_WATERMARK),
    )


def test_update_upserts_months_and_refreshes_top_craftsman_in_every_month(spark, store):
    february = {"order_created_date": date(2024, 2, 1)}
    before = build_mart(warehouse(spark, february, {}), store)
    new_order = LATER_LOAD | {"craftsman_id": 2}
    after = update_mart(
        warehouse(spark, february, {}, new_order, new_order | APRIL, new_order | APRIL),
        store,
    )

    assert_rows(
        history.build_update_report(before, after),
        "report_period count_order top_craftsman_id action",
        *[
            ("2024-02", 1, 2, "refreshed"),
            ("2024-03", 2, 2, "refreshed"),
            ("2024-04", 2, 2, "inserted"),
        ],
    )
    assert get_mart_ids(before).items() < get_mart_ids(after).items()
    assert_rows(
        after.read(LOAD_LOG),
        "id load_dttm",
        (1, LOAD_TIME),
        (2, LATER_LOAD["load_dttm"]),
    )
    assert_rows(
        history.publish_change_feed(store),
        "report_period change_type old_top_craftsman_id",
        *[
            ("2024-02", "changed", 1),
            ("2024-03", "changed", 1),
            ("2024-04", "inserted", None),
        ],
    )


def test_update_writes_only_affected_months_when_top_craftsman_is_unchanged(
    spark, store
):
    undated = {"order_created_date": None}
    build_mart(warehouse(spark, {}, APRIL, undated), store)
    after = update_mart(
        warehouse(spark, {}, APRIL, undated, LATER_LOAD | APRIL, LATER_LOAD | undated),
        store,
    )
    assert_rows(
        after.read_with_replaced(MART),
        "report_period",
        ("2024-03",),
        ("2024-04",),
        ("2024-04",),
    )
    assert_rows(after.read(MART_REJECTS), "report_period count_order", (None, 2))


def test_rejected_row_is_removed_and_reinserted_with_new_id_once_valid(spark, store):
    (first_id,) = get_mart_ids(build_mart(warehouse(spark, {}), store)).values()
    after_rejection = update_mart(
        warehouse(spark, {}, customers=[LATER_LOAD | {"customer_address": None}]), store
    )
    assert get_mart_ids(after_rejection) == {}
    assert_rows(
        after_rejection.read(MART_REJECTS), "null_columns", ("customer_address",)
    )
    assert_rows(history.publish_change_feed(store), "change_type", ("removed",))

    restored = update_mart(
        warehouse(spark, {}, customers=[{"load_dttm": utc(2024, 6, 1)}]), store
    )
    assert get_mart_ids(restored)[1, "2024-03"] > first_id
    assert_rows(restored.read(MART_REJECTS), "null_columns")


def test_ids_and_partitions_match_for_small_and_large_tables(spark, tmp_path):
    def build_and_update(name: str) -> tuple:
        store = Store(spark, str(tmp_path / name))
        orders = [
            APRIL,
            {},
            {"order_created_date": None},
            LATER_LOAD | {"customer_id": 2},
        ]
        tables = warehouse(spark, *orders, customers=[{}, {"customer_id": 2}])
        build_mart(tables, store, as_of=LOAD_TIME)
        snapshot = update_mart(tables, store)
        return get_mart_ids(snapshot), {
            path.split("/")[-2] for path in snapshot.read(MART).inputFiles()
        }

    expected = {(1, "2024-03"): 1, (1, "2024-04"): 2, (2, "2024-03"): 3}, {
        "period=2024-03",
        "period=2024-04",
    }
    assert build_and_update("small") == expected
    with large_data_paths(spark):
        assert build_and_update("large") == expected


def test_update_after_duplicate_repair_matches_full_build(spark, store, tmp_path):
    dims_with_duplicates = {
        "d_customer": [{}, {"customer_id": 2}],
        "d_craftsman": [{}, {"craftsman_id": 2}],
        "d_product": [{}],
    }
    duplicate_customer = {"customer_id": 2}
    facts = assign_order_ids(
        {"craftsman_id": 2},
        duplicate_customer,
        duplicate_customer | APRIL,
        duplicate_customer | {"order_created_date": None},
    )
    input_tables = open_tables(
        spark, write_tables(tmp_path / "in", f_order=facts, **dims_with_duplicates)
    )
    build_mart(OrderTables.of(input_tables), store)
    repaired = OrderTables.of(
        repair_duplicates(
            input_tables, Store(spark, str(tmp_path / "repaired")), utc(2025, 1, 1)
        )
    )
    updated = update_mart(repaired, store)
    assert_rows(history.drift(updated, repaired), "customer_id")
    assert_rows(
        updated.read(MART),
        "customer_id count_order top_craftsman_id",
        (1, 2, 1),
        (1, 1, 1),
    )
    assert_rows(updated.read(MART_REJECTS), "customer_id report_period", (1, None))


def test_update_rebuilds_missing_craftsman_counts(spark, store):
    build_mart(warehouse(spark, {}, {}), store)
    draft = store.draft()
    draft.drop(CRAFTSMAN_COUNTS)
    draft.publish()
    updated = update_mart(
        warehouse(spark, {}, {}, LATER_LOAD | APRIL | {"craftsman_id": 2}), store
    )
    assert_rows(updated.read(MART), "top_craftsman_id", (1,), (1,))


def test_update_is_invisible_until_committed_and_noop_update_keeps_watermark(
    spark, store
):
    assert get_current_watermark(store.snapshot()) == INITIAL_WATERMARK
    update_mart(warehouse(spark, {}), store)
    tables = warehouse(spark, {}, LATER_LOAD)
    columns = "count_order log_entries watermark"

    prepare_update(tables, store)
    assert_rows(
        history.compute_control_totals(store.snapshot()), columns, (1, 1, LOAD_TIME)
    )
    for _ in range(2):
        assert_rows(
            history.compute_control_totals(update_mart(tables, store)),
            columns,
            (2, 2, LATER_LOAD["load_dttm"]),
        )


def test_backfill_updates_only_requested_months_without_advancing_watermark(
    spark, store
):
    before = build_mart(warehouse(spark, {}, APRIL), store)
    tables = warehouse(
        spark,
        {},
        APRIL,
        LATER_LOAD,
        LATER_LOAD | {"order_created_date": date(2024, 4, 30)},
    )
    after = backfill_months(tables, store, "2024-04", "2024-04")
    assert_rows(
        after.read(MART), "report_period count_order", ("2024-03", 1), ("2024-04", 2)
    )
    assert_rows(
        history.drift(after, tables), "report_period new_count_order", ("2024-03", 2)
    )
    assert (get_mart_ids(after), get_current_watermark(after)) == (
        get_mart_ids(before),
        LOAD_TIME,
    )

    for skipped_count in (2, 0):
        assert_rows(
            advance_watermark(tables, store),
            "delta_orders next_watermark",
            (skipped_count, LATER_LOAD["load_dttm"]),
        )
        assert_rows(store.snapshot().read(LOAD_LOG), "id", (1,), (2,))
    with pytest.raises(ValueError, match="before it starts"):
        backfill_months(tables, store, "2024-05", "2024-04")


def test_interrupted_catch_up_resumes_after_last_published_quarter(
    spark, store, monkeypatch
):
    july = utc(2024, 7, 1)
    tables = warehouse(
        spark, {}, {"load_dttm": july - MICROSECOND}, APRIL | {"load_dttm": july}
    )
    original_log_watermark = mart_catch_up.log_watermark

    def fail_after_first_quarter(draft, watermark):
        if watermark > LOAD_TIME:
            raise ConnectionError("The cluster is gone.")
        original_log_watermark(draft, watermark)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(mart_catch_up, "log_watermark", fail_after_first_quarter)
        mart_catch_up.catch_up(tables, store)
    assert_rows(
        mart_catch_up.catch_up(tables, store),
        "batch inserted_rows changed_rows mart_rows total_spent",
        ("2024-Q2", 0, 1, 1, Decimal(20)),
        ("2024-Q3", 1, 0, 2, Decimal(30)),
    )


def test_catch_up_precomputes_next_quarter_without_publishing_it_early(
    spark, store, monkeypatch
):
    original_recompute = mart_catch_up.recompute_months
    original_revise = mart_catch_up.revise_mart
    recompute_done = Semaphore(0)

    def recompute_and_signal(*args):
        recomputed = original_recompute(*args)
        recompute_done.release()
        return recomputed

    def revise_after_both_recomputes(draft, recomputed):
        assert (
            draft.version > 1
            or recompute_done.acquire(timeout=300)
            and recompute_done.acquire(timeout=300)
        )
        return original_revise(draft, recomputed)

    monkeypatch.setattr(mart_catch_up, "recompute_months", recompute_and_signal)
    monkeypatch.setattr(mart_catch_up, "revise_mart", revise_after_both_recomputes)
    q2_order = APRIL | {"craftsman_id": 2, "load_dttm": utc(2024, 4, 2)}
    mart_catch_up.catch_up(warehouse(spark, {}, q2_order, q2_order), store)
    q1_snapshot = store.snapshot(1)
    q2_snapshot = store.snapshot(2)
    assert_rows(
        q1_snapshot.read(MART), "report_period top_craftsman_id", ("2024-03", 1)
    )
    assert_rows(q1_snapshot.read(CRAFTSMAN_COUNTS), "craftsman_id order_count", (1, 1))
    assert_rows(
        q2_snapshot.read(MART),
        "report_period top_craftsman_id",
        ("2024-03", 2),
        ("2024-04", 2),
    )
    assert_rows(
        q2_snapshot.read(CRAFTSMAN_COUNTS), "craftsman_id order_count", (1, 1), (2, 2)
    )


def test_update_detects_sparse_changes_in_large_dimensions(spark, store, tmp_path):
    """The dimensions are too large to broadcast, but their changed ids are not."""
    customers = [
        {"customer_id": i} | (LATER_LOAD if i == 1 else {}) for i in range(20_000)
    ]
    products = [
        {"product_id": i} | (LATER_LOAD if i == 2 else {}) for i in range(20_000)
    ]
    orders = assign_order_ids(
        *(
            {"customer_id": i, "product_id": i} | (LATER_LOAD if i == 3 else {})
            for i in range(5)
        )
    )
    folder = write_tables(
        tmp_path / "in", d_customer=customers, d_product=products, f_order=orders
    )
    tables = read_order_tables(spark, folder)
    before = build_mart(tables, store, as_of=LOAD_TIME)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        report_df = history.build_update_report(before, update_mart(tables, store))
    assert_rows(
        report_df,
        "customer_id action",
        *enumerate(["kept", "inserted", "inserted", "inserted", "kept"]),
    )


def test_partitioned_mart_matches_full_build_after_every_update(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    rng = random.Random(1)
    table_names = (F_ORDER.name, D_CUSTOMER.name, D_PRODUCT.name)
    current_tables, change_source = (
        {name: generate_edge_case_tables(seed)[name] for name in table_names}
        for seed in (3, 4)
    )
    mutable_columns = (
        "order_status",
        "order_completion_date",
        "customer_address",
        "customer_birthday",
        "product_type",
    )

    previous = build_mart(
        read_order_tables(spark, write_tables(tmp_path / "start", **current_tables)),
        store,
    )
    for day in range(2, 6):
        load_metadata = {"load_dttm": utc(2025, 1, day)}
        for name, rows in current_tables.items():
            for row in rng.sample(rows, 4):
                row |= {
                    column: value
                    for column, value in rng.choice(change_source[name]).items()
                    if column in mutable_columns
                }
                row |= load_metadata
        for i, order in enumerate(rng.sample(change_source[F_ORDER.name], 10)):
            current_tables[F_ORDER.name].append(
                order | load_metadata | {"order_id": 1000 * day + i}
            )

        folder = write_tables(tmp_path / f"day{day}", **current_tables)
        updated = update_mart(read_order_tables(spark, folder), store)
        assert_matches_sql(updated.read(MART), statement("mart_build"), folder)
        assert_matches_sql(
            updated.read(MART_REJECTS), statement("mart_rejects"), folder
        )
        old_ids = get_mart_ids(previous)
        new_ids = get_mart_ids(updated)
        assert len(set(new_ids.values())) == len(new_ids)
        for key, mart_id in new_ids.items():
            assert (
                mart_id == old_ids[key]
                if key in old_ids
                else mart_id > max(old_ids.values())
            )
        previous = updated

    compacted_df = upkeep.compact(store).read(MART)
    assert all("/period=20" in path for path in compacted_df.inputFiles())
    assert collect_rows(compacted_df, "id", *REPORT_COLUMNS) == collect_rows(
        previous.read(MART)
    )
