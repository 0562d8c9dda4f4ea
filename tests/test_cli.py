"""End-to-end CLI tests covering scheduler and analyst workflows."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from orderloom.cli import main
from orderloom.registry import get_all_queries
from orderloom.schemas import EXT_CUSTOMERS, F_ORDER
from orderloom.sources.delimited import write_delimited
from orderloom.storage.store import Store
from tests.comparing import assert_rows
from tests.marketplace import make_df, assign_order_ids, write_tables

WAREHOUSE = {"d_customer": [{}], "d_product": [{}], "f_order": [{}]}


@pytest.fixture
def orderloom(spark, tmp_path):
    """Return a CLI runner that expands `@name` to `tmp_path/name`."""
    return lambda command, *extra_args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *extra_args]
    )


@pytest.fixture
def published(spark, tmp_path):
    def read_table(folder: str, table: str):
        snapshot = Store(spark, str(tmp_path / folder)).snapshot()
        return snapshot.read(snapshot.describe(table))

    return read_table


def test_rerun_with_corrected_export_updates_mart(
    orderloom, published, tmp_path, capsys
):
    write_tables(tmp_path / "first", src1_orders_wide=[{}])
    write_tables(
        tmp_path / "corrected",
        src1_orders_wide=assign_order_ids({}, {"product_price": Decimal("2.50")}),
    )
    for export in ("first", "corrected"):
        assert (
            orderloom(
                f"run --sources @{export} --warehouse @dwh --mart @mart --batch-time 2025-01-01T03:00"
            )
            == 0
        )

    assert orderloom("verify-mart --warehouse @dwh --mart @mart --output @drift") == 0
    assert orderloom("mart-changes --mart @mart --output @feed") == 0
    assert_rows(
        published("feed", "mart_changes"),
        "old_total_spent new_total_spent",
        (Decimal(10), Decimal("12.5")),
    )
    assert orderloom("query platform_month_report --input @mart --output @report") == 0
    assert_rows(
        published("report", "platform_month_report"),
        "report_period count_order",
        ("2024-03", 2),
    )

    assert orderloom("compact --store @mart") == 0
    capsys.readouterr()
    assert orderloom("tables --store @mart") == 0
    assert "customer_report_mart (0 patches)" in capsys.readouterr().out
    assert (
        orderloom(
            "sql --store @mart", "SELECT platform_earnings FROM customer_report_mart"
        )
        == 0
    )
    assert "1.25" in capsys.readouterr().out
    assert orderloom("expired --store @mart --keep-versions 1") == 0
    assert f"{tmp_path}/mart/customer_report_mart/" in capsys.readouterr().out


def test_change_without_new_load_time_fails_verification_until_backfilled(
    orderloom, tmp_path
):
    write_tables(tmp_path / "old", **WAREHOUSE)
    write_tables(
        tmp_path / "edited", **WAREHOUSE | {"f_order": [{"order_status": "created"}]}
    )
    assert orderloom("build-mart --warehouse @old --mart @mart") == 0
    for command in ("update-mart", "catch-up-mart"):
        assert orderloom(f"{command} --warehouse @edited --mart @mart") == 0
    assert (
        orderloom("verify-mart --warehouse @edited --mart @mart --output @drift") == 1
    )
    assert (
        orderloom(
            "backfill-mart --warehouse @edited --mart @mart --months 2024-03 2024-03"
        )
        == 0
    )
    assert (
        orderloom("verify-mart --warehouse @edited --mart @mart --output @drift") == 0
    )


def test_initial_load_from_existing_warehouse_requires_all_columns(
    orderloom, published, tmp_path
):
    write_tables(tmp_path / "old", **WAREHOUSE)
    load_command = (
        "load --sources @old --initial @old --batch-time 2025-01-01 --warehouse"
    )
    assert orderloom(f"{load_command} @dwh") == 0
    assert_rows(published("dwh", "f_order"), "order_id action", (1, "kept"))

    customers_path = tmp_path / "old" / "d_customer.parquet"
    pq.write_table(
        pq.read_table(customers_path).drop_columns(["customer_email"]), customers_path
    )
    assert orderloom(f"{load_command} @refused") == 1
    assert not (tmp_path / "refused").exists()


def test_audit_fails_only_on_selected_findings(orderloom, published, tmp_path):
    write_tables(tmp_path / "export", ext_products_orders=[{}, {}], ext_customers=[{}])
    assert (
        orderloom("audit --sources @export --output @audit --fail-on unknown_customers")
        == 0
    )
    assert (
        orderloom(
            "audit --sources @export --output @audit --fail-on unknown_customers repeated_order_ids"
        )
        == 1
    )
    assert published("audit", "source_audit").count() == 16


def test_ingests_delimited_files(spark, orderloom, published, tmp_path):
    write_delimited(make_df(spark, EXT_CUSTOMERS, {}), str(tmp_path / "files"))
    assert orderloom("ingest ext_customers --files @files --output @sources") == 0
    assert_rows(published("sources", "ext_customers"), "customer_name", ("Bo Buyer",))


def test_stream_processes_each_landed_file_once(spark, orderloom, published, tmp_path):
    write_tables(tmp_path / "dwh", **WAREHOUSE)
    for _ in range(2):
        make_df(spark, F_ORDER, {}).write.mode("append").parquet(
            str(tmp_path / "landing" / "f_order")
        )
        assert (
            orderloom(
                "stream count-statuses --landing @landing --input @dwh --output @counts"
            )
            == 0
        )
    assert_rows(
        published("counts", "daily_status_counts"),
        "count_order amount",
        (2, Decimal(20)),
    )


def test_query_accepts_only_its_own_parameters(orderloom, published, tmp_path):
    write_tables(tmp_path / "dwh", f_order=[{"order_status": "created"}])
    assert (
        orderloom(
            "query open_order_aging --input @dwh --output @aging --report-date 2024-03-15"
        )
        == 0
    )
    assert_rows(published("aging", "open_order_aging"), "oldest_days", (10,))
    assert orderloom("query open_order_aging --input @dwh --ranks 3") == 1
    assert orderloom("query open_order_aging --input @aging") == 1


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    listed_queries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_queries] == list(get_all_queries())
    assert main(["list", "mart_build"]) == 0
    assert "One row per customer and month" in capsys.readouterr().out
