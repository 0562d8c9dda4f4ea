"""Test each exact report on a marketplace dataset small enough to verify by hand. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from orderloom.defaults import BATCH_TIME
from orderloom.mart import queries as mart
from orderloom.reports import queries as reports
from tests.comparing import assert_rows
from tests.marketplace import assign_order_ids, write_tables


def order(
    customer_id: int,
    craftsman_id: int,
    product_id: int,
    month: int,
    day: int,
    took: int | None,
    **overrides,
) -> dict:
    return {
        "customer_id": customer_id,
        "craftsman_id": craftsman_id,
        "product_id": product_id,
        "order_created_date": date(2024, month, day),
        "order_completion_date": took and date(2024, month, day + took),
        "order_status": "done" if took else "in progress",
        **overrides,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write tables with a mug repriced from 10 to 12 and a toy at 30. The last order is loaded after the watermark."""
    toy = {
        "product_id": 3,
        "product_name": "Top",
        "product_type": "toys",
        "product_price": Decimal(30),
    }
    addresses = [
        (1, "1 First Road"),
        (2, "1 First Road"),
        (3, "2 Second Road"),
        (4, None),
        (5, "1 First Road"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        d_customer=[{"customer_id": customer_id} for customer_id in (1, 2, 3)],
        d_craftsman=[{}, {"craftsman_id": 2}],
        d_product=[{}, {"product_id": 2, "product_price": Decimal(12)}, toy],
        f_order=assign_order_ids(
            order(1, 1, 1, month=1, day=1, took=2),
            order(1, 2, 3, month=1, day=11, took=None),
            order(2, 1, 1, month=1, day=20, took=5),
            order(1, 1, 2, month=2, day=1, took=1),
            order(1, 2, 3, month=2, day=2, took=None, load_dttm=BATCH_TIME),
        ),
        src1_orders_wide=[
            {"order_created_date": date(2024, 1, day), "customer_address": address}
            for day, address in addresses
        ],
    )


def test_craftsman_month_mart(spark, shop):
    assert_rows(
        reports.craftsman_month_mart(spark, shop),
        "craftsman_id report_period total_sales craftsman_earnings customer_count median_time_order_completed",
        (1, "2024-01", 20, 18, 2, Decimal("3.5")),
        (1, "2024-02", 12, Decimal("10.8"), 1, 1),
        (2, "2024-01", 30, 27, 1, None),
        (2, "2024-02", 30, 27, 1, None),
    )


def test_category_month_report_gives_ties_equal_rank(spark, shop):
    assert_rows(
        reports.category_month_report(spark, shop),
        "report_period product_type count_order customer_count total_spent popularity_rank",
        ("2024-01", "ceramics", 2, 2, 20, 1),
        ("2024-01", "toys", 1, 1, 30, 2),
        ("2024-02", "ceramics", 1, 1, 12, 1),
        ("2024-02", "toys", 1, 1, 30, 1),
    )


def test_platform_month_report(spark, shop):
    assert_rows(
        reports.platform_month_report(spark, shop),
        "report_period customer_count new_customers count_order total_spent spent_change earnings_year_to_date",
        ("2024-01", 2, 2, 3, 50, None, 5),
        ("2024-02", 1, 0, 2, 42, -8, Decimal("9.2")),
    )


def test_top_customers(spark, shop):
    top_customers_df = reports.top_customers_by_month(spark, shop, ranks=1)
    expected = [("2024-01", 1, 40, 2 / 3), ("2024-02", 1, 42, 1)]
    assert_rows(
        top_customers_df, "report_period customer_id total_spent order_share", *expected
    )


def test_lifetime_summary_includes_customers_without_orders(spark, shop):
    assert_rows(
        reports.customer_lifetime_summary(spark, shop),
        "customer_id count_order active_months craftsman_count total_spent median_gap_days",
        *[(1, 4, 2, 2, 82, 10), (2, 1, 1, 1, 10, None), (3, 0, 0, 0, 0, None)],
    )


def test_cohort_retention(spark, shop):
    cohorts_df = reports.customer_cohort_retention(spark, shop)
    assert_rows(
        cohorts_df,
        "cohort months_later cohort_size retention",
        ("2024-01", 0, 2, 1),
        ("2024-01", 1, 2, 0.5),
    )


def test_returning_to_previous_address_creates_new_version(spark, shop):
    assert_rows(
        reports.customer_address_history(spark, shop),
        "version customer_address valid_from valid_to",
        (1, "1 First Road", date(2024, 1, 1), date(2024, 1, 3)),
        (2, "2 Second Road", date(2024, 1, 3), date(2024, 1, 5)),
        (3, "1 First Road", date(2024, 1, 5), None),
    )


def test_price_versions_include_only_repriced_products(spark, shop):
    versions_df = reports.product_price_versions(spark, shop)
    assert_rows(
        versions_df,
        "product_name version order_count price_change",
        ("Mug", 1, 2, None),
        ("Mug", 2, 1, 2),
    )


def test_open_order_aging(spark, shop):
    assert_rows(
        reports.open_order_aging(spark, shop, date(2024, 2, 11)),
        "craftsman_id order_status open_orders older_than_30_days oldest_days open_amount",
        (2, "in_progress", 2, 1, 31, 60),
    )


def test_top_craftsman_and_category_reports_include_all_ties(spark, shop):
    expected = [(1, 1, 2, 2), (1, 2, 2, 2), (2, 1, 1, 1)]
    assert_rows(
        mart.top_craftsman_ties(spark, shop),
        "customer_id craftsman_id order_count tied_craftsmen",
        *expected,
    )
    january_df = mart.top_category_ties(spark, shop).filter("report_period = '2024-01'")
    assert_rows(
        january_df,
        "customer_id product_type tied_types",
        (1, "ceramics", 2),
        (1, "toys", 2),
        (2, "ceramics", 1),
    )


def test_late_arriving_order_restates_month_and_adds_customer_to_refresh_scope(
    spark, shop
):
    assert_rows(
        mart.mart_restatements(spark, shop),
        "report_period count_order total_spent pending_customers pending_orders pending_amount",
        ("2024-02", 2, 42, 1, 1, 30),
    )
    scope_df = mart.mart_refresh_scope(spark, shop)
    assert_rows(
        scope_df,
        "customer_id by_order by_customer total_orders total_months delta_months",
        (1, 1, 0, 4, 2, 1),
    )
