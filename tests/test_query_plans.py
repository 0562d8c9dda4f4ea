"""Test the physical plan properties that the jobs need in order to scale to large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from orderloom.defaults import BATCH_TIME, WATERMARK
from orderloom.functions.dates import order_in_periods
from orderloom.mart import changes, delta, report
from orderloom.mart.orders import OrderTables
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.numbering import max_id_subquery
from orderloom.plans.mart_update import build_mart
from orderloom.quality.source_checks import find_null_rows
from orderloom.schemas import D_PRODUCT, EXT_ORDERS, F_ORDER, SRC1_ORDERS
from orderloom.session import temporary_settings
from orderloom.sources import staging
from orderloom.sources.staging import union_source_rows, staged_rows
from orderloom.sources.tables import open_tables
from orderloom.warehouse import dimensions, facts
from orderloom.warehouse.dimensions import CUSTOMER, PRODUCT
from tests.comparing import assert_rows
from tests.marketplace import assign_order_ids, write_tables


@pytest.fixture
def tables(spark, awkward_folder):
    return open_tables(spark, awkward_folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, omitting scalar subqueries because they always produce a single row."""
    buffer = io.StringIO()
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ), redirect_stdout(buffer):
        df.explain()
    lines, subquery_depth = [], None
    for line in buffer.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if subquery_depth is None or depth <= subquery_depth:
            subquery_depth = depth if line[depth:].startswith("Subquery") else None
            lines.append(line[depth:])
    return "\n".join(lines)


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


def merged_products(tables):
    target_df = tables.read(D_PRODUCT)
    source_df = dimensions.get_latest_candidates(union_source_rows(tables), PRODUCT)
    return dimensions.merge_dimension(
        target_df,
        source_df,
        PRODUCT,
        BATCH_TIME,
        max_id_subquery(PRODUCT.id, target_df),
    )


def merged_facts(tables):
    target_df = tables.read(F_ORDER)
    source_df = facts.build_facts(
        staged_rows(tables), facts.build_surrogate_key_lookups(tables)
    )
    return facts.merge_facts(
        target_df, source_df, BATCH_TIME, max_id_subquery("order_id", target_df)
    )


def mart(tables):
    return report.mart_rows(OrderTables.of(tables))


def touched_months(tables):
    return delta.get_touched_months(OrderTables.of(tables), WATERMARK)


@pytest.mark.parametrize(
    "step", [staged_rows, merged_products, merged_facts, mart, touched_months]
)
def test_plan_has_no_single_partition_table_broadcast_or_python_udf(
    as_if_large, tables, step
):
    plan = get_physical_plan(step(tables))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)
    # Only bitmap filters and the shard counts and offsets of hot keys may be broadcast.
    for broadcast in re.findall(r"BroadcastExchange.*\n(.*)", plan):
        assert re.search(
            r"_shards#|_(word|bits)_\d#|min\(serial#", broadcast
        ), broadcast


def test_filter_is_pushed_down_through_salted_join(as_if_large, tables):
    plan = get_physical_plan(
        OrderTables.of(tables).priced().filter(order_in_periods(["2024-09", "2024-10"]))
    )
    assert "_shard#" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_created_date,2024-09-01\)", plan
    )


def test_delta_pushes_down_watermark_and_skips_old_facts_when_empty(
    as_if_large, tables
):
    plan = get_physical_plan(
        delta.get_candidate_facts(OrderTables.of(tables), WATERMARK)
    )
    assert all(
        "(load_dttm,2024-11-15" in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan)
    )
    assert all(
        "partial_bit_or" in shuffle_input
        for shuffle_input in re.findall(r"\nExchange .*\n(.*)", plan)
    )
    noop_plan = get_physical_plan(
        delta.get_candidate_facts(OrderTables.of(tables), BATCH_TIME)
    )
    assert (
        noop_plan.count("FileScan") == 1
        and "GreaterThan(load_dttm" in noop_plan
        and "Exchange" not in noop_plan
    )


def test_rejected_rows_filters_out_valid_orders_before_join(
    spark, as_if_large, tmp_path, monkeypatch
):
    orders = assign_order_ids({"product_price": None}, {"customer_id": 2}, *[{}] * 50)
    customers = [{}, {"customer_id": 2, "customer_name": None}]
    folder = write_tables(tmp_path, ext_products_orders=orders, ext_customers=customers)
    join_input_counts = []

    def look_up_spy(df, *lookups, **kwargs):
        join_input_counts.append(df.count())
        return look_up(df, *lookups, **kwargs)

    monkeypatch.setattr(staging, "look_up", look_up_spy)
    assert_rows(
        staging.rejected_rows(open_tables(spark, folder)), "order_id", (1,), (2,)
    )
    assert sum(join_input_counts) == 2


def test_product_description_is_nulled_once_product_id_is_resolved(as_if_large, tables):
    orders_df = facts.build_facts_with_unresolved(
        tables.read(SRC1_ORDERS), facts.build_surrogate_key_lookups(tables)
    )
    plan = get_physical_plan(orders_df)
    assert (
        plan.count("Exchange hashpartitioning", 0, plan.index("if (isnull(product_id"))
        == 2
    )
    assert orders_df.filter(
        "product_id IS NOT NULL AND product_description IS NOT NULL"
    ).isEmpty()


@pytest.mark.parametrize("null_safe", [(), ("key",)])
def test_large_lookup_is_pruned_by_semi_join_before_shuffle(spark, null_safe):
    small_df = spark.range(3).selectExpr("nullif(id * 1500000, 0) AS key")
    large_df = (
        spark.range(2_000_000)
        .selectExpr("nullif(id, 0) AS key", "id")
        .groupBy("key")
        .min("id")
    )
    joined_df = look_up(small_df, Lookup(large_df, ["key"], "left", null_safe))
    assert re.search(
        r"partial_min.*\n(Project.*\n)?BroadcastHashJoin.*LeftSemi",
        get_physical_plan(joined_df),
    )
    assert_rows(
        joined_df,
        "key min(id)",
        (None, 0 if null_safe else None),
        (1_500_000, 1_500_000),
        (3_000_000, None),
    )


def test_mart_prunes_product_text_columns(tables):
    assert not get_scanned_columns(mart(tables)) & {
        "product_name",
        "product_description",
    }


def test_as_of_filter_is_pushed_down_to_every_scan(tables):
    scans = re.findall(
        r"PushedFilters: (.*)",
        get_physical_plan(report.mart_rows(OrderTables.of(tables).as_of(WATERMARK))),
    )
    assert len(scans) >= 3 and all(
        "LessThanOrEqual(load_dttm" in scan for scan in scans
    )


def test_rejected_months_plan_skips_median_and_mode_aggregations(tables):
    assert not re.search(
        r"percentile|mode\(|craftsman_id",
        get_physical_plan(report.rejected_rows(OrderTables.of(tables))),
    )


def test_dimension_merge_scans_only_dimension_columns_and_join_keys(tables):
    columns = get_scanned_columns(
        dimensions.extract_candidates(
            union_source_rows(tables, CUSTOMER.staged_columns), CUSTOMER
        )
    )
    assert columns == {
        *CUSTOMER.staged_columns,
        "craftsman_id",
        "product_id",
        "customer_id",
    }


def test_mart_update_scans_only_non_detail_columns_of_stored_rows(tables, store):
    built_mart = build_mart(OrderTables.of(tables), store)
    stored_df = changes.read_stored_months(
        built_mart, changes.build_customer_filter(tables.read(F_ORDER))
    )
    assert get_scanned_columns(stored_df.select(*changes.NON_DETAIL_COLUMNS)) == set(
        changes.NON_DETAIL_COLUMNS
    )


def test_null_check_is_pushed_down_without_shuffle(tables):
    plan = get_physical_plan(find_null_rows(tables.read(EXT_ORDERS)))
    assert "Exchange" not in plan and re.search(
        r"PushedFilters: .*IsNull\(product_price\)", plan
    )
