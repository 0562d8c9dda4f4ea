"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import pytest

from orderloom.reports import estimates
from orderloom.reports.queries import approx_distinct_buyers, approx_heavy_keys
from orderloom.statements import statement
from tests.comparing import connect, collect_rows


def assert_buyer_estimates_within_tolerance(spark, folder: str) -> None:
    columns = ("level", "report_period", "product_type", "count_order", "buyers")
    exact_rows = (
        connect(folder)
        .sql(statement("exact_distinct_buyers"))
        .select(*columns)
        .fetchall()
    )
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    estimated_counts = {
        row[:-1]: row[-1]
        for row in collect_rows(approx_distinct_buyers(spark, folder), *columns)
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_heavy_keys_are_found(
    estimates_df, exact_counts: dict[tuple[str, int], int], num_orders: int
) -> None:
    rows = collect_rows(estimates_df)
    estimated_counts = {(entity, key): count for entity, key, count, _ in rows}
    assert len(estimated_counts) == rows.total() and all(
        total == num_orders for *_, total in rows
    )
    assert all(
        key in estimated_counts
        for key, count in exact_counts.items()
        if count >= 0.01 * num_orders
    )
    assert all(
        exact_counts[key] >= 0.005 * num_orders >= abs(count - exact_counts[key])
        for key, count in estimated_counts.items()
    )


def test_buyer_estimates_are_within_tolerance(spark, folder):
    assert_buyer_estimates_within_tolerance(spark, folder)


def test_buyer_estimates_are_within_tolerance_at_high_cardinality(spark, data_dir):
    assert_buyer_estimates_within_tolerance(spark, str(data_dir / "sf0.1"))


def test_finds_heavy_hitters(spark, folder):
    exact_counts = {
        row[:2]: row[2]
        for row in connect(folder).sql(statement("exact_key_counts")).fetchall()
    }
    assert_heavy_keys_are_found(
        approx_heavy_keys(spark, folder), exact_counts, sum(exact_counts.values()) // 3
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Heavy hitters occur first, last or evenly spread; each task also sees tens of thousands of singleton keys."""
    num_orders = 300_000
    facts_df = spark.range(0, num_orders, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, if(id % 100 = 1, -2, id)) AS customer_id",
        "if(id < 3000, -1, if(id < 4400, -2, id)) AS craftsman_id",
        "if(id >= 297000, -1, if(id % 99 = 0, -2, id)) AS product_id",
    )
    exact_counts = {
        (entity, key): count
        for entity in ("customer", "craftsman", "product")
        for (key,), count in collect_rows(facts_df, f"{entity}_id").items()
    }
    assert_heavy_keys_are_found(
        estimates.find_heavy_hitters(facts_df), exact_counts, num_orders
    )
