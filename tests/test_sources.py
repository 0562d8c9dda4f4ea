"""Tests for reading sources: joins, unions, schema validation and delimited files."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.quality.queries import new_source_audit
from orderloom.schemas import (
    BIGINT,
    DATE,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    PRICE,
    TEXT,
    declare_table,
    nullable_field,
)
from orderloom.sources.delimited import (
    ingest_files,
    declare_quarantine_table,
    write_delimited,
)
from orderloom.sources.queries import sources_unify, staging_rejects
from orderloom.sources.tables import (
    CatalogTables,
    SchemaMismatchError,
    check_types,
    open_tables,
)
from orderloom.storage.store import MissingTableError, publish_table
from tests.comparing import assert_rows, collect_rows
from tests.marketplace import make_arrow_table, make_df, assign_order_ids, write_tables

SALES = declare_table(
    "sales",
    nullable_field("id", BIGINT),
    nullable_field("day", DATE),
    nullable_field("price", PRICE),
    nullable_field("note", TEXT),
)

# Synthetic strings that exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    *(None, "", " ", "  padded  ", "null", "NULL", "n/a", "\\N", "#comment", "\t"),
    *('"', '""', '"quoted"', 'a,"b",c', ",", "\\", '\\"', "ends in \\", "'"),
    *(
        "\n",
        "\r",
        "\r\n",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "ends in a break\n",
        "\n\nstarts with two",
    ),
    *(
        "Zoe\u0308",
        "Иван",
        "😀",
        "\ufeffmark",
        "\u2028",
        "\x00",
        "a\x00b",
        "long, " * 20_000,
    ),
]


def test_rows_are_deduplicated_across_sources(spark, tmp_path):
    order = {"product_description": None}
    folder = write_tables(
        tmp_path,
        src1_orders_wide=[order, order, order | {"order_status": "done "}],
        ext_products_orders=[order],
        ext_customers=[{}, {}],
    )
    assert_rows(
        sources_unify(spark, folder), "order_id order_status", (1, "done"), (1, "done ")
    )


def test_lookups_drop_unmatched_orders_and_fan_out_on_multiple_matches(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        src2_orders_customers=assign_order_ids(
            {}, {"craftsman_id": 2}, {"product_id": None}
        ),
        src2_masters_products=[{}, {"product_type": "glass"}, {"product_id": None}],
    )
    assert_rows(
        sources_unify(spark, folder),
        "order_id product_type",
        (1, "ceramics"),
        (1, "glass"),
    )


def test_only_orders_with_null_merge_keys_are_rejected(spark, tmp_path):
    orders = assign_order_ids(
        {"customer_email": None, "order_created_date": None},
        {"customer_name": "", "product_description": None, "customer_id": None},
    )
    rejected_df = staging_rejects(
        spark, write_tables(tmp_path, src1_orders_wide=orders)
    )
    assert_rows(
        rejected_df, "order_id null_columns", (1, "order_created_date,customer_email")
    )


@pytest.mark.parametrize("query", [sources_unify, new_source_audit])
def test_source_with_schema_mismatch_is_rejected(spark, tmp_path, query):
    folder = write_tables(tmp_path)
    customers = make_arrow_table(EXT_CUSTOMERS, [{}]).drop_columns(
        ["customer_email", "customer_birthday"]
    )
    pq.write_table(
        customers.append_column("customer_birthday", pa.array(["1990"])),
        f"{folder}/ext_customers.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="customer_birthday is string, not date.*customer_email is missing",
    ):
        query(spark, folder)


def test_tables_can_be_read_from_catalog(spark):
    make_df(spark, EXT_ORDERS, {}, {}).selectExpr(
        "0 AS unused", "*"
    ).createOrReplaceGlobalTempView(EXT_ORDERS.name)
    make_df(spark, EXT_CUSTOMERS, {}).createOrReplaceTempView("buyers")
    assert EXT_CUSTOMERS not in open_tables(spark, "catalog:global_temp")

    tables = CatalogTables(spark, "global_temp", {EXT_CUSTOMERS.name: "buyers"})
    check_types(tables, [EXT_ORDERS, EXT_CUSTOMERS])
    assert collect_rows(tables.read(EXT_ORDERS)) == collect_rows(
        make_df(spark, EXT_ORDERS, {}, {})
    )


def test_each_table_is_read_from_first_matching_location(spark, store, tmp_path):
    publish_table(
        EXT_CUSTOMERS.name,
        make_df(spark, EXT_CUSTOMERS, {"customer_name": "Cy Ingested"}),
        store.root,
    )
    export_folder = write_tables(
        tmp_path / "exports", ext_products_orders=[{}], ext_customers=[{}]
    )
    assert_rows(
        sources_unify(spark, f"{store.root},{export_folder}"),
        "customer_name",
        ("Cy Ingested",),
    )
    with pytest.raises(MissingTableError, match=EXT_ORDERS.name):
        open_tables(spark, f"{store.root},{tmp_path}").read(EXT_ORDERS)


def test_delimited_round_trip_preserves_all_values(spark, store, tmp_path):
    table = declare_table(
        "texts",
        nullable_field("first", TEXT),
        nullable_field("id", BIGINT),
        nullable_field("last", TEXT),
    )
    df = make_df(
        spark,
        table,
        *(
            {"first": text, "id": row_id, "last": text}
            for row_id, text in enumerate(EDGE_CASE_STRINGS)
        ),
    )
    write_delimited(df.union(df), str(tmp_path / "export"))
    snapshot = ingest_files(str(tmp_path / "export"), table, store)
    assert collect_rows(snapshot.read(table)) == collect_rows(df.union(df))
    assert_rows(snapshot.read(declare_quarantine_table(table)), "misfits")


def test_malformed_records_are_quarantined_in_full(spark, store, tmp_path):
    lines = [
        "id,day,price,note",
        "1,2024-02-29,1.50,fine",
        '2,,,""',
        "3,2023-02-29,1.50,no such day",
        "4,2024,1.005,both cut short by a cast",
        "5,2024-01-01,123456789.00,too large",
        "6.5,2024-01-01,1.50,no whole number",
        "7,2024-01-01,1.50",
        "8,2024-01-01,1.50,one,too many",
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    snapshot = ingest_files(str(tmp_path / "sales.csv"), SALES, store)
    assert_rows(
        snapshot.read(SALES),
        "id day price note",
        (1, date(2024, 2, 29), Decimal("1.50"), "fine"),
        (2, None, None, ""),
    )
    assert_rows(
        snapshot.read(declare_quarantine_table(SALES)),
        "raw_id misfits",
        *[
            ("3", "day"),
            ("4", "day,price"),
            ("5", "price"),
            ("6.5", "id"),
            ("7", "field_count"),
            ("8", "field_count"),
        ],
    )


def test_file_with_header_mismatch_is_rejected(spark, store, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "id,price,day,note\n1,1.50,2024-01-01,swapped\n"
    )
    with pytest.raises(Exception, match="header"):
        ingest_files(str(tmp_path / "sales.csv"), SALES, store)
    assert store.versions() == []
