"""Shuffles of large tables must exclude wide text columns. All people and products here are fictional."""

from __future__ import annotations

import io
import random
import re
from collections.abc import Iterable, Iterator
from contextlib import redirect_stdout
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from orderloom.defaults import BATCH_TIME
from orderloom.mart.orders import read_order_tables
from orderloom.mart.refresh import refresh_months
from orderloom.operators import joins
from orderloom.plans import queries as plans
from orderloom.plans.mart_update import build_mart
from orderloom.plans.warehouse_load import (
    WAREHOUSE_TABLES,
    WarehouseLoad,
    build_catalog_load,
)
from orderloom.quality import queries as quality
from orderloom.schemas import (
    CRAFTSMAN_COUNTS,
    EXT_CUSTOMERS,
    F_ORDER,
    MART,
    SRC1_ORDERS,
)
from orderloom.session import temporary_settings
from orderloom.sources import queries as sources
from orderloom.sources.staging import EXT, SOURCE_TABLES, conform
from orderloom.sources.tables import open_tables
from orderloom.statements import statement
from orderloom.storage.scratch import materialize
from orderloom.streaming.feeds import deduplicate_across_batches
from orderloom.warehouse import facts, key_codes
from orderloom.warehouse import queries as warehouse
from tests.comparing import assert_matches_sql, assert_rows
from tests.marketplace import assign_order_ids, write_tables


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan_output:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_output.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def shuffles(spark, as_if_large, monkeypatch) -> list[set[str]]:
    """Record `get_shuffled_columns` for every DataFrame written during the test."""
    shuffled_columns = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: shuffled_columns.extend(get_shuffled_columns(df))
            or original_write(df)
        ),
    )
    return shuffled_columns


@pytest.fixture
def compared(spark, as_if_large, monkeypatch) -> list[int]:
    """Record the input row count of each `distinct` call on full-width order rows."""
    row_counts, df_class = [], type(spark.range(0))
    original_distinct = df_class.distinct

    def distinct_spy(df: DataFrame) -> DataFrame:
        if set(SRC1_ORDERS.columns) <= set(df.columns):
            row_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(df_class, "distinct", distinct_spy)
    return row_counts


def write_with_default_dimensions(folder, **rows_by_table: list[dict]) -> str:
    return write_tables(
        folder,
        **{"d_craftsman": [{}], "d_product": [{}], "d_customer": [{}]} | rows_by_table,
    )


def assert_order_shuffles_exclude_natural_keys(shuffles: list[set[str]]) -> None:
    order_shuffles = [
        columns
        for columns in shuffles
        if {"order_created_date", "customer_code"} <= columns
    ]
    assert order_shuffles and not any(
        columns & set(facts.NATURAL_KEYS) for columns in order_shuffles
    )


def test_load_compares_only_duplicates_and_does_not_shuffle_natural_keys(
    spark, shuffles, compared, store, tmp_path
):
    orders = assign_order_ids(
        {},
        {"customer_name": "Cy"},
        {"product_description": None},
        {"craftsman_name": "Zed"},
    )
    folder = write_tables(tmp_path / "in", src1_orders_wide=[*orders, orders[0]])
    snapshot = WarehouseLoad(open_tables(spark, folder), store, BATCH_TIME).run()
    assert_rows(
        snapshot.read(F_ORDER),
        "product_id craftsman_id customer_id",
        (2, 1, 1),
        (2, 1, 2),
        (1, 1, 1),
        (2, 2, 1),
    )
    assert compared == [2]
    assert_order_shuffles_exclude_natural_keys(shuffles)


def test_key_hash_collisions_are_resolved_by_value(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_codes, "key_hash", lambda key: "7L")
    orders = assign_order_ids(
        {},
        {"customer_name": "Unknown"},
        {"product_name": "Jug"},
        {"craftsman_name": None},
    )
    products = [{}, {"product_id": 2, "product_name": "Jug"}]
    tables = open_tables(
        spark,
        write_with_default_dimensions(
            tmp_path, src1_orders_wide=orders, d_product=products
        ),
    )
    facts_df = facts.build_facts(
        tables.read(SRC1_ORDERS), facts.build_surrogate_key_lookups(tables)
    )
    assert_rows(facts_df, "source_order_id product_id", (1, 1), (3, 2))


def test_facts_join_three_dimensions_in_two_shuffles(spark, as_if_large, tmp_path):
    existing_facts = assign_order_ids(
        {}, {"product_id": 9}, {"craftsman_id": 9}, {"customer_id": 9}
    )
    tables = open_tables(
        spark, write_with_default_dimensions(tmp_path, f_order=existing_facts)
    )
    joined_df = facts.join_dimensions(tables.read(F_ORDER), tables)
    fact_shuffles = [
        columns for columns in get_shuffled_columns(joined_df) if "order_id" in columns
    ]
    assert len(fact_shuffles) == 2 and not any(
        columns & {"craftsman_name", "product_name"} for columns in fact_shuffles
    )
    assert_rows(
        joined_df,
        "order_id product_name craftsman_name customer_name",
        (1, "Mug", "Pia Potter", "Bo Buyer"),
        (2, None, "Pia Potter", "Bo Buyer"),
        (3, "Mug", None, "Bo Buyer"),
        (4, "Mug", "Pia Potter", None),
    )


def test_initial_load_uses_zstd_compression(spark, tmp_path):
    plans.warehouse_first_load(
        spark,
        write_tables(tmp_path / "in", src1_orders_wide=[{}]),
        str(tmp_path / "out"),
    )
    footers = [pq.read_metadata(path) for path in (tmp_path / "out").rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_refresh_does_not_shuffle_orders_and_ignores_prefilter_false_positives(
    spark, shuffles, store, tmp_path, monkeypatch
):
    orders = [{}, {"order_created_date": date(2024, 2, 1)}, {"customer_id": 2}]
    customers = [{}, {"customer_id": 2}]
    before, after = (
        read_order_tables(
            spark,
            write_with_default_dimensions(
                tmp_path / name, f_order=assign_order_ids(*rows), d_customer=customers
            ),
        )
        for name, rows in {"before": orders, "after": orders * 2}.items()
    )
    build_mart(before, store)
    monkeypatch.setattr(joins, "key_hash", lambda key: "0L")
    draft = store.draft()
    affected_months_df = spark.sql(
        "SELECT 1L AS customer_id, DATE '2024-03-01' AS month"
    )
    priced_df = materialize(after.priced())
    shuffles.clear()
    refresh_months(draft, affected_months_df, priced_df, after.customers)
    assert shuffles and not any("order_id" in columns for columns in shuffles)
    expected = (1, "2024-03", 2), (1, "2024-02", 1), (2, "2024-03", 1)
    assert_rows(draft.read(MART), "customer_id report_period count_order", *expected)
    assert draft.read(CRAFTSMAN_COUNTS).groupBy().sum("order_count").first()[0] == 4


def test_only_unresolved_orders_retain_natural_keys(spark, as_if_large, tmp_path):
    orders = assign_order_ids(
        {},
        {"product_name": "Jug"},
        {"craftsman_email": None},
        {"order_created_date": None},
    )
    tables = open_tables(
        spark, write_with_default_dimensions(tmp_path, src1_orders_wide=orders)
    )
    assert_rows(
        facts.build_facts_with_unresolved(
            tables.read(SRC1_ORDERS), facts.build_surrogate_key_lookups(tables)
        ),
        "source_order_id unresolved customer_id customer_name product_description",
        (1, "", 1, None, None),
        (2, "product", 1, "Bo Buyer", "Blue glaze"),
        (3, "craftsman", 1, "Bo Buyer", None),
        (4, "order_created_date", 1, "Bo Buyer", None),
    )


def test_catalog_load_does_not_shuffle_natural_keys(spark, shuffles, store, tmp_path):
    tables = open_tables(
        spark, write_with_default_dimensions(tmp_path / "in", src1_orders_wide=[{}])
    )
    qualified_names = {}
    spark.sql("CREATE SCHEMA IF NOT EXISTS narrow")
    for table in (*SOURCE_TABLES, *WAREHOUSE_TABLES):
        qualified_names[table.name] = f"narrow.{table.name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW narrow.{table.name} AS SELECT * FROM parquet.`{tables.path(table)}`"
        )
    build_catalog_load(spark, qualified_names, store, BATCH_TIME).run()
    assert_rows(
        spark.table(qualified_names[F_ORDER.name]),
        "order_id product_id craftsman_id customer_id",
        (1, 1, 1, 1),
    )
    assert_order_shuffles_exclude_natural_keys(shuffles)


def test_fact_merge_anti_join_shuffles_only_updated_facts(
    spark, as_if_large, tmp_path, monkeypatch
):
    existing_facts = assign_order_ids(
        {"order_status": "created"}, *[{"customer_id": 9}] * 5
    )
    folder = write_with_default_dimensions(
        tmp_path, src1_orders_wide=[{}], f_order=existing_facts
    )
    row_counts, df_class = [], type(spark.range(0))
    original_join = df_class.join

    def join_spy(df, other, on=None, how=None):
        if how == "left_anti":
            row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(df_class, "join", join_spy)
    assert_rows(
        warehouse.fact_merge(spark, folder), "action", ("updated",), *[("kept",)] * 5
    )
    assert row_counts == [1]


def test_status_transitions_are_found_without_shuffling_natural_keys(
    spark, shuffles, tmp_path
):
    folder = write_with_default_dimensions(
        tmp_path, src1_orders_wide=[{}], f_order=[{"order_status": "created"}]
    )
    transitions_df = quality.fact_status_transitions(spark, folder)
    assert_rows(
        transitions_df, "old_status new_status order_count", ("created", "done", 1)
    )
    assert_order_shuffles_exclude_natural_keys(shuffles)


def test_surplus_facts_are_found_without_shuffling_natural_keys(
    spark, shuffles, tmp_path
):
    folder = write_with_default_dimensions(
        tmp_path, src1_orders_wide=[{}, {}], f_order=assign_order_ids({}, {}, {})
    )
    assert_rows(
        quality.dq_surplus_facts(spark, folder), "source_orders surplus_facts", (1, 2)
    )
    assert_order_shuffles_exclude_natural_keys(shuffles)


def test_staging_compares_only_duplicate_candidates_across_sources(
    spark, compared, tmp_path
):
    src1_orders = [
        *assign_order_ids(*[{}] * 8),
        {"order_id": 2, "customer_address": None},
    ]
    folder = write_tables(
        tmp_path,
        src1_orders_wide=src1_orders,
        ext_products_orders=[{}],
        ext_customers=[{}, {}],
    )
    assert_rows(
        sources.sources_unify(spark, folder),
        "order_id",
        *((order["order_id"],) for order in src1_orders),
    )
    assert compared == [4]


def test_large_batch_compares_only_duplicate_candidates(
    spark, compared, store, tmp_path
):
    # Hashing skips nulls, so the last two rows differ but have the same hash.
    colliding_rows = [
        {"customer_name": "x", "customer_address": None},
        {"customer_name": None, "customer_address": "x"},
    ]
    folder = write_tables(
        tmp_path / "in",
        src1_orders_wide=[*assign_order_ids(*[{}] * 6), {}, *colliding_rows],
    )
    draft = store.draft()
    batch_df = open_tables(spark, folder).read(SRC1_ORDERS)
    assert_rows(
        deduplicate_across_batches(draft, "orders", batch_df.filter("order_id < 3")),
        "order_id",
        (1,),
        (1,),
        (1,),
        (2,),
    )
    assert_rows(
        deduplicate_across_batches(draft, "orders", batch_df),
        "order_id",
        (3,),
        (4,),
        (5,),
        (6,),
    )
    assert compared == [4, 4]


def test_batch_replay_shuffles_orders_only_to_join_them_once(spark, shuffles, tmp_path):
    folder = write_with_default_dimensions(
        tmp_path, f_order=assign_order_ids({}, {"load_dttm": BATCH_TIME})
    )
    batches_df = plans.mart_batch_replay(spark, folder)
    assert_rows(
        batches_df,
        "batch inserted_rows changed_rows",
        ("2024-Q1", 1, 0),
        ("2025-Q1", 0, 1),
    )
    assert sum("order_id" in columns for columns in shuffles) == 2


def test_conflicts_are_counted_without_comparing_all_orders(spark, compared, tmp_path):
    orders = assign_order_ids({}, {}, {"customer_address": "3 New Street"})
    conflicts_df = quality.dq_dim_conflicts(
        spark, write_tables(tmp_path, src1_orders_wide=[*orders, orders[0]])
    )
    assert_rows(conflicts_df, "dimension variant_count row_count", ("customer", 2, 3))
    assert compared == [2]


def test_salted_lookup_reuses_join_shuffle_for_deduplication(
    spark, as_if_large, tmp_path, capsys
):
    customers = [
        {},
        {},
        {"customer_id": 2, "customer_name": "Cy"},
        {"customer_id": 2, "customer_name": "Cy"},
    ]
    orders = assign_order_ids(*[{}] * 40, {"customer_id": 2})
    folder = write_tables(tmp_path, ext_products_orders=orders, ext_customers=customers)
    joined_df = conform(open_tables(spark, folder), EXT)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"HashAggregate.*\n.*Exchange hashpartitioning\(customer_id#\w+, _shard#", plan
    )
    assert_rows(joined_df, "customer_name", *[("Bo Buyer",)] * 40, ("Cy",))


@pytest.fixture
def written(spark, as_if_large, monkeypatch) -> list[set[str]]:
    """Record the columns of every DataFrame written during the test."""
    written_columns = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: written_columns.append(set(df.columns)) or original_write(df)
        ),
    )
    return written_columns


def test_batch_replay_writes_orders_once_for_all_quarters(spark, written, tmp_path):
    folder = write_with_default_dimensions(
        tmp_path, f_order=assign_order_ids({}, {"load_dttm": BATCH_TIME})
    )
    assert_rows(
        plans.mart_batch_replay(spark, folder),
        "batch delta_orders",
        ("2024-Q1", 1),
        ("2025-Q1", 1),
    )
    assert sum("order_id" in columns for columns in written) == 1


def test_status_transitions_check_stages_orders_without_natural_keys(
    spark, written, tmp_path
):
    orders = assign_order_ids({}, {"product_name": "Jug"})
    existing_facts = [{"order_status": "created"}]
    folder = write_with_default_dimensions(
        tmp_path, ext_products_orders=orders, ext_customers=[{}], f_order=existing_facts
    )
    transitions_df = quality.fact_status_transitions(spark, folder)
    assert_rows(
        transitions_df, "old_status new_status order_count", ("created", "done", 1)
    )
    assert_order_shuffles_exclude_natural_keys(written)


def test_surplus_facts_check_stages_orders_without_natural_keys(
    spark, written, tmp_path
):
    customers = [{}, {"customer_address": "3 New Street"}]
    existing_facts = assign_order_ids({}, {}, {})
    folder = write_with_default_dimensions(
        tmp_path,
        ext_products_orders=[{}],
        ext_customers=customers,
        f_order=existing_facts,
    )
    assert_rows(
        quality.dq_surplus_facts(spark, folder), "source_orders surplus_facts", (2, 1)
    )
    assert_order_shuffles_exclude_natural_keys(written)


def test_surplus_facts_check_handles_key_hash_collisions(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_codes, "key_hash", lambda key: "7L")
    orders = assign_order_ids({}, {"customer_name": "Unknown"})
    folder = write_with_default_dimensions(
        tmp_path, src1_orders_wide=orders, f_order=assign_order_ids({}, {}, {})
    )
    assert_rows(
        quality.dq_surplus_facts(spark, folder), "source_orders surplus_facts", (1, 2)
    )


def test_staging_keeps_lookup_variants_and_drops_exact_duplicates(spark, as_if_large):
    df = spark.range(60).selectExpr("id", "if(id < 58, 1L, id) AS key")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'a'), (1L, NULL), (58L, 'b'), (58L, 'B'), (NULL, 'c') AS t(key, name)"
    )
    joined_df = joins.look_up(
        df,
        joins.Lookup(lookup_df.union(lookup_df), ["key"], distinct=True),
        spread_by=["id"],
    )
    assert_rows(
        joined_df.groupBy("name").count(),
        "name count",
        ("a", 58),
        (None, 58),
        ("b", 1),
        ("B", 1),
    )


def test_conflict_count_receives_only_potentially_conflicting_keys(
    spark, as_if_large, tmp_path, monkeypatch
):
    input_dfs = []
    original_check = quality.staging_checks.dimension_conflicts
    monkeypatch.setattr(
        quality.staging_checks,
        "dimension_conflicts",
        lambda df: input_dfs.append(df) or original_check(df),
    )
    # No order references Di's second address, so it is not a conflict.
    customers = [
        {"customer_address": None},
        {"customer_id": 7, "customer_name": "Di", "customer_address": ""},
    ]
    src1_orders = assign_order_ids({}, {"customer_name": "Cy"}, {"customer_name": "Di"})
    external_tables = {
        "ext_products_orders": [{"order_id": 9}],
        "ext_customers": customers,
    }
    folder = write_tables(tmp_path, src1_orders_wide=src1_orders, **external_tables)
    assert_rows(
        quality.dq_dim_conflicts(spark, folder),
        "name variant_count row_count",
        ("Bo Buyer", 2, 2),
    )
    assert_rows(
        input_dfs[0],
        "customer_name product_name",
        *[("Bo Buyer", None)] * 2,
        ("Di", None),
        (None, None),
    )


@pytest.fixture
def shuffled_to_join(spark, monkeypatch) -> Iterator[list[int]]:
    """Record the input row count of each salted join whose lookup exceeds a 16 kB broadcast threshold."""
    row_counts = []
    original_salted_join = joins.salted_join

    def salted_join_spy(df: DataFrame, lookup: joins.Lookup, *salt_args) -> DataFrame:
        if not joins.is_small(lookup.table):
            row_counts.append(df.count())
        return original_salted_join(df, lookup, *salt_args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield row_counts


def generate_person_rows(role: str, ids: Iterable[int]) -> list[dict]:
    """Generate a row for each ID, with a random address so the data compresses poorly."""
    rng = random.Random(1)
    return [
        {f"{role}_id": person_id, f"{role}_address": rng.randbytes(200).hex()}
        for person_id in ids
    ]


def test_staging_shuffles_only_orders_with_rare_join_keys(
    spark, shuffled_to_join, tmp_path
):
    craftsmen, customers = (
        generate_person_rows(role, [1, 1, 2, *range(2, 200)]) * 2
        for role in ("craftsman", "customer")
    )
    rare_ids = [*range(2, 200), 999, None]
    orders = assign_order_ids(
        *[{}] * 6000,
        *({"craftsman_id": person_id} for person_id in rare_ids),
        *({"customer_id": person_id} for person_id in rare_ids),
        *(
            {"craftsman_id": person_id, "customer_id": person_id}
            for person_id in rare_ids
        ),
    )
    lookups = {"src3_craftsmen": craftsmen, "src3_customers": customers}
    folder = write_tables(tmp_path, src3_orders=orders + orders[::50], **lookups)
    assert_matches_sql(
        sources.sources_unify(spark, folder), statement("sources_unify"), folder
    )
    assert 0 < sum(shuffled_to_join) < 5 * len(rare_ids)


def test_hot_key_with_too_many_variants_to_broadcast_is_shuffled(
    spark, shuffled_to_join, tmp_path
):
    tables = open_tables(
        spark,
        write_tables(
            tmp_path, ext_customers=generate_person_rows("customer", [1] * 200)
        ),
    )
    df = spark.range(5000).selectExpr("id", "1L AS customer_id")
    (joined_df,) = joins.look_up_wide(
        df, [df], [joins.Lookup(tables.read(EXT_CUSTOMERS), ["customer_id"])], ["id"]
    )
    assert (joined_df.count(), shuffled_to_join) == (5000 * 200, [5000])
