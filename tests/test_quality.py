"""Test the data quality checks on tables small enough to verify by hand. All people and data issues are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from orderloom.quality import queries as quality
from orderloom.sources.queries import sources_conformed, staging_rejects
from orderloom.warehouse.queries import dim_candidates
from tests.comparing import assert_rows, collect_rows
from tests.marketplace import DEFAULT_ROW, assign_order_ids, utc, write_tables

ORDER_DATE = DEFAULT_ROW["order_created_date"]
OPEN_ORDER = {"order_status": "in progress", "order_completion_date": None}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    """Write source exports where `ext` has two copies of a `src1` order and one order for each other data issue."""
    moved_customer = {"customer_id": 2, "customer_name": "Cy Twice"}
    return write_tables(
        tmp_path_factory.mktemp("exports"),
        src1_orders_wide=[{}],
        ext_products_orders=[
            {},
            *assign_order_ids(
                {}, {"customer_id": 2}, {"customer_id": 9}, {"product_price": None}
            ),
        ],
        ext_customers=[
            {},
            {},
            moved_customer,
            moved_customer | {"customer_address": "7 Other Street"},
        ],
    )


@pytest.fixture(scope="module")
def loaded(tmp_path_factory) -> str:
    """Write one order exported in two statuses and stored three times under a duplicated product, plus two bad facts."""
    return write_tables(
        tmp_path_factory.mktemp("loaded"),
        src1_orders_wide=[{}, OPEN_ORDER],
        d_craftsman=[{}],
        d_customer=[{}],
        d_product=[{}, {"product_id": 2}],
        f_order=assign_order_ids(
            {},
            {"product_id": 2},
            {"product_id": 2},
            {
                "order_created_date": date(2024, 1, 30),
                "order_status": "lost",
                "load_dttm": utc(2024, 3, 11),
            },
            {"customer_id": 8, "order_completion_date": None},
        ),
    )


def test_every_exported_row_is_accounted_for(spark, exports):
    assert_rows(
        quality.load_row_accounting(spark, exports),
        "source exported_rows multiplied_rows dropped_rows repeated_rows shared_rows rejected_rows fact_rows",
        ("src1", 1, 0, 0, 0, 0, 0, 1),
        ("src2", 0, 0, 0, 0, 0, 0, 0),
        ("src3", 0, 0, 0, 0, 0, 0, 0),
        ("ext", 5, 1, 1, 1, 1, 1, 2),
    )


def test_row_counts_reconcile_on_sample_data(spark, data_dir):
    balance = "exported_rows + multiplied_rows - dropped_rows - repeated_rows - shared_rows - rejected_rows - fact_rows"
    row_counts_df = quality.load_row_accounting(spark, str(data_dir / "sf0.01"))
    assert collect_rows(row_counts_df.selectExpr(balance, "repeated_rows > 0")) == {
        (0, True): 4
    }


def test_cross_source_duplicate_is_conformed_once_per_source(spark, exports):
    expected = [("src1", 1), ("ext", 1), ("ext", 2), ("ext", 2), ("ext", 4)]
    assert_rows(sources_conformed(spark, exports), "source order_id", *expected)
    assert_rows(
        staging_rejects(spark, exports), "order_id null_columns", (4, "product_price")
    )


def test_customer_with_two_addresses_yields_two_candidates_and_a_conflict(
    spark, exports
):
    assert_rows(
        dim_candidates(spark, exports),
        "dimension name address last_order_date",
        ("craftsman", "Pia Potter", "1 Kiln Lane", ORDER_DATE),
        ("product", "Mug", None, ORDER_DATE),
        ("customer", "Bo Buyer", "2 Market Row", ORDER_DATE),
        ("customer", "Cy Twice", "2 Market Row", ORDER_DATE),
        ("customer", "Cy Twice", "7 Other Street", ORDER_DATE),
    )
    assert_rows(
        quality.dq_dim_conflicts(spark, exports),
        "dimension name variant_count",
        ("customer", "Cy Twice", 2),
    )
    conflicts_df = quality.dq_fact_conflicts(spark, exports)
    assert_rows(
        conflicts_df,
        "customer_name row_count order_id_count state_count",
        ("Cy Twice", 2, 1, 1),
    )


def test_detects_duplicates_id_collisions_and_join_losses(spark, exports):
    duplicates_df = quality.dq_duplicate_order_ids(spark, exports)
    assert_rows(
        duplicates_df, "source order_id row_count version_count", ("ext", 1, 2, 1)
    )
    assert_rows(
        quality.dq_order_id_collisions(spark, exports),
        "order_id row_count sources",
        (2, 2, "ext"),
    )
    assert_rows(
        quality.dq_repeat_purchases(spark, exports),
        "customer_id row_count order_count",
        (1, 3, 2),
    )
    assert_rows(
        quality.dq_null_rows(spark, exports),
        "order_id null_columns",
        (4, "product_price"),
    )
    histogram_df = quality.dq_orders_per_customer(spark, exports)
    assert_rows(
        histogram_df,
        "source order_count customer_count",
        ("src1", 1, 1),
        ("ext", 1, 2),
        ("ext", 2, 1),
    )
    losses_df = quality.dq_source_join_losses(spark, exports).filter("order_rows > 0")
    assert_rows(
        losses_df,
        "lookup_table unmatched matched_once multiplied",
        ("ext_customers", 1, 3, 1),
    )


def test_detects_outdated_order_version_and_backward_status_transition(spark, loaded):
    versions_df = quality.dq_outdated_order_versions(spark, loaded)
    assert_rows(
        versions_df,
        "source order_id earliest_status latest_status",
        ("src1", 1, "in_progress", "done"),
    )
    assert_rows(
        quality.fact_status_transitions(spark, loaded),
        "old_status new_status order_count completion_dates_lost is_backward",
        ("done", "in_progress", 1, 1, True),
    )


def test_surplus_and_missing_at_source_facts_explain_reconciliation_gap(spark, loaded):
    surplus_df = quality.dq_surplus_facts(spark, loaded)
    assert_rows(
        surplus_df,
        "product_id first_order_id source_orders surplus_facts surplus_amount",
        (1, 1, 2, 1, 10),
    )
    assert_rows(quality.facts_missing_at_source(spark, loaded), "order_id", (4,))
    gaps_df = quality.source_warehouse_reconcile(spark, loaded)
    assert_rows(
        gaps_df,
        "report_period order_gap amount_gap",
        ("2024-01", -1, -10),
        ("2024-03", -2, -20),
    )


def test_stored_orders_are_counted_as_orphaned_rejected_or_in_mart(spark, tmp_path):
    customers = [{}, {"customer_id": 2, "customer_email": None}]
    facts = assign_order_ids(
        {}, {}, {"customer_id": 2}, {"customer_id": 8}, {"order_created_date": None}
    )
    folder = write_tables(tmp_path, d_customer=customers, d_product=[{}], f_order=facts)
    assert_rows(
        quality.mart_order_accounting(spark, folder),
        "report_period stored_orders orphan_orders rejected_orders mart_orders rejected_amount mart_amount",
        ("2024-03", 4, 1, 1, 2, 10, 20),
        (None, 1, 0, 1, 0, 10, 0),
    )


def test_detects_warehouse_anomalies_integrity_issues_and_late_facts(spark, loaded):
    anomalies_df = quality.dq_order_anomalies(spark, loaded)
    assert_rows(
        anomalies_df, "order_id rule", (4, "unknown_status"), (5, "done_without_date")
    )
    statuses_df = quality.dq_status_histogram(spark, loaded)
    assert_rows(
        statuses_df,
        "order_status order_count is_known",
        ("done", 4, True),
        ("lost", 1, False),
    )
    assert_rows(
        quality.dq_warehouse_integrity(spark, loaded),
        "dimension surplus_rows orphan_facts",
        *[("d_craftsman", 0, 0), ("d_product", 1, 0), ("d_customer", 0, 1)],
    )
    late_df = quality.late_fact_profile(spark, loaded)
    assert_rows(
        late_df,
        "load_date late_count max_lag_days",
        (date(2024, 3, 10), 0, 5),
        (date(2024, 3, 11), 1, 41),
    )
