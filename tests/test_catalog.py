"""Tests for reading and publishing tables by name in the session catalog."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.defaults import BATCH_TIME
from orderloom.mart.history import compute_column_totals
from orderloom.plans.mart_update import build_mart, prepare_update, update_mart
from orderloom.plans.warehouse_load import WAREHOUSE_TABLES, build_catalog_load
from orderloom.schemas import MART
from orderloom.sources.staging import SOURCE_TABLES
from orderloom.sources.tables import SchemaMismatchError
from orderloom.storage import files, upkeep
from orderloom.storage.catalog import TAKEN_OVER, NameInUseError
from orderloom.storage.store import MissingTableError
from tests.comparing import assert_rows, collect_rows
from tests.marketplace import assign_order_ids, utc, write_tables
from tests.test_mart import APRIL, LATER_LOAD, warehouse


@pytest.fixture
def schema(spark) -> str:
    name = f"shop_{files.generate_unique_name()}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


def register_catalog_tables(spark, schema: str, folder: str) -> dict[str, str]:
    catalog_names = {
        table.name: f"{schema}.table_{i}"
        for i, table in enumerate((*SOURCE_TABLES, *WAREHOUSE_TABLES))
    }
    for table, name in catalog_names.items():
        spark.sql(
            f"CREATE TABLE {name} USING parquet LOCATION '{folder}/{table}.parquet'"
        )
    return catalog_names


def test_registered_mart_exposes_latest_published_version_with_column_comments(
    spark, store, schema
):
    name = f"{schema}.report"
    build_mart(warehouse(spark, {"product_id": 9}), store)
    assert main(["register", "--store", store.root, f"{MART.name}={name}"]) == 0
    assert_rows(spark.table(name), "id")

    update_mart(warehouse(spark, {}), store)
    tables = warehouse(spark, {}, LATER_LOAD, LATER_LOAD | APRIL)
    prepare_update(tables, store)
    assert_rows(spark.table(name), "id report_period count_order", (1, "2024-03", 1))
    snapshot = update_mart(tables, store)
    assert collect_rows(spark.newSession().table(name)) == collect_rows(
        snapshot.read(MART)
    )
    actual_columns = collect_rows(
        compute_column_totals(spark, name),
        "column_name",
        "data_type",
        "comment",
        "value_count",
    )
    expected_columns = {
        (field.name, field.dataType.simpleString(), field.metadata["comment"], 2)
        for field in MART.schema
    }
    assert set(actual_columns) == expected_columns

    update_mart(
        warehouse(
            spark,
            {},
            APRIL,
            customers=[{"customer_email": None, "load_dttm": utc(2025, 1, 1)}],
        ),
        store,
    )
    assert_rows(spark.table(name), "id")


def test_register_does_not_replace_managed_table(spark, store, schema):
    spark.range(1).write.saveAsTable(f"{schema}.precious")
    build_mart(warehouse(spark, {}), store)
    with pytest.raises(NameInUseError, match="precious"):
        upkeep.register(store, {MART.name: f"{schema}.precious"})
    assert_rows(spark.table(f"{schema}.precious"), "id", (0,))


def test_load_reads_and_publishes_mapped_tables_with_consecutive_ids(
    spark, store, schema, tmp_path
):
    jug = {"product_name": "Jug"}
    orders = assign_order_ids(
        {"product_name": "Vase"}, jug, jug | {"order_status": "created"}
    )
    folder = write_tables(
        tmp_path / "in",
        src1_orders_wide=orders,
        f_order=[{"order_id": 40, "product_id": 7}],
    )
    original_files = {path: path.read_bytes() for path in Path(folder).iterdir()}
    catalog_names = register_catalog_tables(spark, schema, folder)
    expected = [(40, 7, "done"), (41, 8, "done"), (42, 8, "created"), (43, 9, "done")]

    build_catalog_load(spark, catalog_names, store, BATCH_TIME).run()
    assert_rows(
        spark.table(catalog_names["f_order"]),
        "order_id product_id order_status",
        *expected,
    )
    assert all(
        spark.table(catalog_names[table.name]).columns == table.columns
        for table in WAREHOUSE_TABLES
    )
    assert_rows(spark.table(catalog_names["f_order"] + TAKEN_OVER), "order_id", (40,))

    rerun_command = f"load --sources catalog:{schema} --warehouse {store.root} --batch-time {BATCH_TIME.date() + timedelta(1)}"
    assert (
        main(
            [
                *rerun_command.split(),
                "--names",
                *(f"{table}={name}" for table, name in catalog_names.items()),
            ]
        )
        == 0
    )
    assert_rows(
        spark.table(catalog_names["f_order"]),
        "order_id product_id order_status",
        *expected,
    )
    assert_rows(
        spark.table(catalog_names["d_product"]),
        "product_id product_name",
        (8, "Jug"),
        (9, "Vase"),
    )
    assert {
        path: path.read_bytes() for path in Path(folder).iterdir()
    } == original_files


def test_load_fails_before_writing_on_missing_table_or_schema_mismatch(
    spark, store, schema, empty_folder
):
    catalog_names = register_catalog_tables(spark, schema, empty_folder)
    with pytest.raises(MissingTableError, match="nowhere"):
        build_catalog_load(
            spark,
            catalog_names | {"ext_customers": f"{schema}.nowhere"},
            store,
            BATCH_TIME,
        )
    with pytest.raises(SchemaMismatchError, match="d_customer.load_dttm"):
        build_catalog_load(
            spark,
            catalog_names | {"d_customer": catalog_names["ext_customers"]},
            store,
            BATCH_TIME,
        )
    assert not Path(store.root).exists()
