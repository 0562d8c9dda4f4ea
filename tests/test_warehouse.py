"""Tests for the dimension and fact merges and the warehouse load that runs them. All personal data is fictional."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from orderloom.defaults import BATCH_TIME
from orderloom.plans import warehouse_load
from orderloom.plans.queries import warehouse_first_load
from orderloom.plans.warehouse_load import (
    WAREHOUSE_TABLES,
    WarehouseLoad,
    summarize_load,
)
from orderloom.schemas import (
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    INCOMING_FACTS,
    STAGING,
    STAGING_REJECTS,
)
from orderloom.sources.tables import open_tables
from orderloom.storage.scratch import materialize
from orderloom.storage.store import Store, month_of_folder
from orderloom.warehouse.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    get_latest_candidates,
    merge_dimension,
)
from orderloom.warehouse.facts import HELD_BACK_ORDERS, merge_facts
from orderloom.warehouse.queries import fact_build
from orderloom.warehouse.repair import REPAIRED_FACTS, repair_duplicates
from tests.comparing import assert_rows, collect_rows
from tests.conftest import large_data_paths
from tests.marketplace import DEFAULT_ROW, make_df, assign_order_ids, write_tables

LOAD_TIME = DEFAULT_ROW["load_dttm"]


def run_dimension_merge(spark, dimension, existing_rows, orders):
    candidates_df = get_latest_candidates(make_df(spark, STAGING, *orders), dimension)
    return merge_dimension(
        make_df(spark, dimension.table, *existing_rows),
        candidates_df,
        dimension,
        BATCH_TIME,
        F.lit(100),
    )


def run_fact_merge(spark, existing_rows, incoming_rows):
    return merge_facts(
        make_df(spark, F_ORDER, *existing_rows),
        make_df(spark, INCOMING_FACTS, *incoming_rows),
        BATCH_TIME,
        F.lit(100),
    )


def collect_warehouse_rows(warehouse):
    return [collect_rows(warehouse.read(table)) for table in WAREHOUSE_TABLES]


def test_dimension_merge_uses_latest_order_attributes_including_nulls(spark):
    orders = [
        {"order_created_date": None, "customer_address": "9 Undated Way"},
        {"order_created_date": date(2024, 1, 1), "customer_address": "8 Old Road"},
        {"order_created_date": date(2024, 2, 1), "customer_address": None},
    ]
    merged_df = run_dimension_merge(spark, CUSTOMER, [{}], orders)
    assert_rows(
        merged_df,
        "customer_id customer_address load_dttm action",
        (1, None, BATCH_TIME, "updated"),
    )


def test_dimension_merge_inserts_new_key_with_conflicting_values_once(spark):
    merged_df = run_dimension_merge(
        spark, PRODUCT, [], [{"product_type": "glass"}, {"product_type": "Wood"}]
    )
    assert_rows(merged_df, "product_type action", ("glass", "inserted"))


def test_null_description_matches_null_but_not_empty_string(spark):
    null_row = {"product_description": None}
    empty_string_row = {"product_description": ""}
    merged_df = run_dimension_merge(
        spark, PRODUCT, [null_row], [null_row, empty_string_row]
    )
    assert_rows(
        merged_df,
        "product_description load_dttm action",
        (None, LOAD_TIME, "kept"),
        ("", BATCH_TIME, "inserted"),
    )


def test_fact_merge_matches_duplicate_keys_in_id_order(spark):
    existing_rows = [
        {"order_id": 7, "order_status": "created"},
        {"order_id": 3, "order_status": "created"},
    ]
    incoming_rows = [
        {"source_order_id": order_id, "order_status": status}
        for order_id, status in [(30, "done"), (10, "created"), (20, "delivery")]
    ]
    merged_df = run_fact_merge(spark, existing_rows, incoming_rows).selectExpr(
        "least(order_id, 101) AS id", "order_status", "action"
    )
    expected = [
        (3, "created", "kept"),
        (7, "delivery", "updated"),
        (101, "done", "inserted"),
    ]
    assert_rows(merged_df, "id order_status action", *expected)


def test_fact_merge_is_idempotent_with_skewed_key(spark, as_if_large):
    orders = [
        {
            "source_order_id": order_id,
            "customer_id": order_id % 3 and order_id % 50,
            "order_status": f"step {order_id}",
        }
        for order_id in range(600)
    ]
    incoming_df = make_df(spark, INCOMING_FACTS, *orders)
    merged_df = materialize(
        merge_facts(
            make_df(spark, F_ORDER, {"customer_id": 0}),
            incoming_df,
            BATCH_TIME,
            F.lit(1),
        )
    )
    assert len(collect_rows(merged_df, "order_id")) == 600
    assert collect_rows(
        merge_facts(merged_df, incoming_df, BATCH_TIME, F.lit(1)), "action"
    ) == {("kept",): 600}


def test_status_spelling_variant_does_not_count_as_update(spark):
    merged_df = run_fact_merge(
        spark, [{"order_status": "in progress"}], [{"order_status": "in-progress"}]
    )
    assert_rows(
        merged_df, "order_status load_dttm action", ("in_progress", LOAD_TIME, "kept")
    )


def test_fact_merge_retains_orders_deleted_from_source(spark):
    assert_rows(
        run_fact_merge(spark, [{}], []),
        "order_id order_status action",
        (1, "done", "kept"),
    )


def test_unresolved_orders_are_quarantined_with_reason(spark, store, tmp_path):
    orders = assign_order_ids(
        {},
        {"customer_name": "Nobody"},
        {"product_price": None, "order_created_date": None},
    )
    dimension_rows = {
        "d_craftsman": [{}],
        "d_product": [{"product_id": 5}, {"product_id": 4}],
        "d_customer": [{}],
    }
    facts_df = fact_build(
        spark,
        write_tables(tmp_path / "in", src1_orders_wide=orders, **dimension_rows),
        store.root,
    )
    assert_rows(facts_df, "source_order_id product_id", (1, 4))
    assert_rows(
        store.snapshot().read(HELD_BACK_ORDERS),
        "source_order_id customer_name unresolved",
        (2, "Nobody", "customer"),
        (3, "Bo Buyer", "product,order_created_date"),
    )


def test_load_quarantines_incomplete_orders_and_does_not_reuse_orphaned_foreign_keys(
    spark, store, tmp_path
):
    orders = assign_order_ids({"product_price": None}, {"customer_name": "Al Early"})
    tables = open_tables(
        spark,
        write_tables(
            tmp_path / "in", src1_orders_wide=orders, f_order=[{"customer_id": 50}]
        ),
    )
    snapshot = WarehouseLoad(tables, store, BATCH_TIME, initial=tables).run()
    assert_rows(
        snapshot.read(D_CUSTOMER),
        "customer_id customer_name",
        (51, "Al Early"),
        (52, "Bo Buyer"),
    )
    assert_rows(snapshot.read(F_ORDER), "customer_id", (50,), (51,))
    for quarantine_table in (STAGING_REJECTS, PRODUCT.skipped_table):
        assert_rows(
            snapshot.read(quarantine_table),
            "order_id null_columns",
            (1, "product_price"),
        )


def test_initial_load_assigns_one_id_per_natural_key_and_reload_is_idempotent(
    spark, store, awkward_folder
):
    facts_df = warehouse_first_load(spark, awkward_folder, store.root)
    for dimension in DIMENSIONS:
        id_key_pairs = collect_rows(facts_df, dimension.id, *dimension.key)
        assert (
            len(id_key_pairs)
            == len({pair[0] for pair in id_key_pairs if pair[0] > 0})
            == len({pair[1:] for pair in id_key_pairs})
        )

    first_snapshot = store.snapshot()
    second_snapshot = WarehouseLoad(
        open_tables(spark, awkward_folder), store, BATCH_TIME + timedelta(days=1)
    ).run()
    assert collect_warehouse_rows(second_snapshot) == collect_warehouse_rows(
        first_snapshot
    )


def test_ids_and_partitions_match_for_small_and_large_tables(
    spark, awkward_folder, tmp_path
):
    def run_load(store_name: str) -> tuple:
        tables = open_tables(spark, awkward_folder)
        snapshot = WarehouseLoad(
            tables, Store(spark, str(tmp_path / store_name)), BATCH_TIME, initial=tables
        ).run()
        return collect_warehouse_rows(snapshot), sorted(
            map(month_of_folder, snapshot.tables[F_ORDER.name]["folders"])
        )

    small_result = run_load("small")
    with large_data_paths(spark):
        assert run_load("large") == small_result


def test_incremental_load_rewrites_only_changed_month_partitions(
    spark, store, tmp_path
):
    def run_load(batch_time, *orders):
        source_dir = write_tables(
            tmp_path / f"{batch_time:%Y}", src1_orders_wide=assign_order_ids(*orders)
        )
        return WarehouseLoad(open_tables(spark, source_dir), store, batch_time).run()

    april_order = {"order_created_date": date(2024, 4, 30)}
    before = run_load(LOAD_TIME, {}, april_order, april_order)
    after = run_load(
        BATCH_TIME, {}, april_order, april_order | {"order_status": "lost"}
    )
    rewritten_partitions = set(after.tables[F_ORDER.name]["folders"]) - set(
        before.tables[F_ORDER.name]["folders"]
    )
    assert [month_of_folder(partition) for partition in rewritten_partitions] == [
        "2024-04"
    ]
    assert_rows(
        after.read(F_ORDER),
        "order_id order_status",
        (1, "done"),
        (2, "done"),
        (3, "lost"),
    )
    assert_rows(
        summarize_load(after).filter("table_name = 'f_order'"),
        "inserted_rows updated_rows kept_rows",
        (0, 1, 2),
    )


def test_failed_load_is_not_published_and_restart_skips_completed_steps(
    spark, store, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError("The cluster is gone.")

    load = WarehouseLoad(
        open_tables(spark, write_tables(tmp_path / "one", src1_orders_wide=[{}])),
        store,
        LOAD_TIME,
    )
    rows_before = collect_warehouse_rows(load.run())
    next_batch_dir = write_tables(
        tmp_path / "two", src1_orders_wide=assign_order_ids({}, {"product_name": "Jug"})
    )
    load = replace(
        load, sources=open_tables(spark, next_batch_dir), batch_time=BATCH_TIME
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse_load, "merge_facts", raise_connection_error)
        load.run()
    assert collect_warehouse_rows(store.snapshot()) == rows_before

    monkeypatch.setattr(warehouse_load, "check_types", raise_connection_error)
    monkeypatch.setattr(warehouse_load, "load_dimension", raise_connection_error)
    snapshot = load.run()
    joined_df = snapshot.read(F_ORDER).join(
        snapshot.read(D_PRODUCT).drop("load_dttm"), "product_id"
    )
    assert_rows(
        joined_df, "product_name load_dttm", ("Mug", LOAD_TIME), ("Jug", BATCH_TIME)
    )


def test_repair_deduplicates_only_complete_keys_and_is_idempotent(
    spark, store, tmp_path
):
    incomplete_key = {"customer_email": None}
    customers = [
        {"customer_id": 2},
        {"customer_id": 1},
        incomplete_key | {"customer_id": 3},
        incomplete_key | {"customer_id": 4},
    ]
    facts = assign_order_ids(
        *({"customer_id": customer_id} for customer_id in (1, 2, 4, 9))
    )
    warehouse = open_tables(
        spark, write_tables(tmp_path / "in", d_customer=customers, f_order=facts)
    )
    repaired = repair_duplicates(warehouse, store, BATCH_TIME)
    assert_rows(repaired.read(D_CUSTOMER), "customer_id", (1,), (3,), (4,))
    assert_rows(
        repaired.read(REPAIRED_FACTS),
        "customer_id load_dttm repointed",
        *[
            (1, LOAD_TIME, False),
            (1, BATCH_TIME, True),
            (4, LOAD_TIME, False),
            (9, LOAD_TIME, False),
        ],
    )
    assert collect_warehouse_rows(
        repair_duplicates(repaired, store, BATCH_TIME + timedelta(days=1))
    ) == collect_warehouse_rows(repaired)
