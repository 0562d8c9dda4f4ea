"""Test the generic operators against plain Python, using skewed data where one key holds a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderloom.functions.rows import row_digest, row_fingerprint
from orderloom.operators import components as graph
from orderloom.operators import joins
from orderloom.operators.joins import (
    INPUT_PARTITION_ID,
    Lookup,
    join,
    sparse_join,
    look_up,
    bitmap_filter,
)
from orderloom.operators.numbering import (
    max_id_subquery,
    add_global_row_number,
    add_row_number_in_parts,
    with_new_ids,
)
from orderloom.operators.ranking import top_per_group, top_per_group_with_ties
from orderloom.operators.skew import SHARDS_PER_PARTITION, detect_hot_keys
from orderloom.session import temporary_settings
from orderloom.storage.scratch import materialize
from tests.comparing import assert_rows, collect_rows

ROW_COUNT = 3000


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, ROW_COUNT, 1, 4).selectExpr("id", key_expr)


@pytest.fixture
def fixed_partitions(spark):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_max_partition_size(df) -> int:
    return max(collect_rows(df.selectExpr("spark_partition_id()")).values())


def test_only_hot_keys_get_shards_in_proportion_to_frequency(as_if_large, skewed):
    shards_by_key, shards_by_id = detect_hot_keys(skewed, ["key"], ["id"])
    assert sorted(shards_by_key.values()) == [
        math.ceil(8 * share * SHARDS_PER_PARTITION) for share in (1 / 6, 1 / 3)
    ]
    assert shards_by_id == {}


@pytest.mark.parametrize("null_safe", [(), ("key",)])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how, null_safe):
    names_df = table(spark, key=[0, 0, None, 2, 5, 5, -1], name=list("abcdefg"))
    lookup = Lookup(names_df, ["key"], how, null_safe)
    unsalted_df = join(skewed, lookup)
    assert collect_rows(
        look_up(skewed, lookup, spread_by=["id"]), *unsalted_df.columns
    ) == collect_rows(unsalted_df)


def test_salting_spreads_hot_key_across_partitions(
    spark, as_if_large, fixed_partitions, skewed
):
    lookup = Lookup(
        spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS value"), ["key"], "left"
    )
    assert get_max_partition_size(join(skewed, lookup)) > ROW_COUNT / 3
    assert (
        get_max_partition_size(look_up(skewed, lookup, spread_by=["id"]))
        < ROW_COUNT / 5
    )


def test_salting_by_input_partition_spreads_identical_rows(
    spark, as_if_large, fixed_partitions
):
    duplicates_df = spark.range(0, ROW_COUNT, 1, 32).selectExpr("id * 0 AS key")
    lookup = Lookup(spark.range(9).selectExpr("id AS key"), ["key"])
    assert (
        get_max_partition_size(
            look_up(duplicates_df, lookup, spread_by=["key", INPUT_PARTITION_ID])
        )
        < ROW_COUNT / 3
    )


def test_detects_hot_keys_with_high_shuffle_partition_count(spark, as_if_large, skewed):
    settings = {
        "spark.sql.shuffle.partitions": "40000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with temporary_settings(spark, settings):
        assert len(detect_hot_keys(skewed, ["key"])[0]) == 2


@pytest.mark.parametrize("words", [2, joins.SIEVE_WORDS])
def test_bitmap_filter_keeps_all_matches_with_few_false_positives(
    spark, as_if_large, skewed, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    lookups = Lookup(table(spark, key=[2, 5, None]), ["key"]), Lookup(
        table(spark, id=[8]), ["id"]
    )
    actual_ids = {
        row_id
        for (row_id,) in collect_rows(
            bitmap_filter(skewed, *lookups, besides="id = 11"), "id"
        )
    }
    expected_ids = {2, 5, 8, 11, *range(1, ROW_COUNT, 6)}
    assert (
        expected_ids <= actual_ids and len(actual_ids - expected_ids) < ROW_COUNT / 16
    )


def test_sparse_join_matches_left_join(spark, as_if_large, skewed, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    names_df = table(spark, key=[0, None, 2, 5, 5, -1], name=list("abcdef"))
    assert collect_rows(sparse_join(skewed, names_df, ["key"])) == collect_rows(
        skewed.join(names_df, "key", "left")
    )


def test_salting_rejects_mismatched_join_key_types(spark, as_if_large, skewed):
    with pytest.raises(TypeError, match="key"):
        look_up(skewed, Lookup(spark.range(5).selectExpr("int(id) AS key"), ["key"]))


def test_global_row_numbers_are_consecutive_in_code_point_order(
    spark, fixed_partitions
):
    words = [None, "", "B", "a", "é", "～", "😀", *(f"w{i:03d}" for i in range(200))]
    shuffled_df = table(
        spark, word=random.Random(1).sample(words, len(words))
    ).repartition(5)
    sorted_words = [None, *sorted(words[1:])]
    assert_rows(
        add_global_row_number(shuffled_df, ["word"], "number"),
        "number word",
        *enumerate(sorted_words, 1),
    )


def test_row_numbering_is_consistent_for_hot_and_regular_keys(
    as_if_large, fixed_partitions, skewed
):
    df = skewed.selectExpr("key", "id % 2 AS side", "-(id DIV 12) AS position")
    groups = defaultdict(list)
    for key, side, position in collect_rows(df).elements():
        groups[key, side].append(position)
    expected = [
        (*group, *ranked)
        for group, positions in groups.items()
        for ranked in enumerate(sorted(positions), 1)
    ]
    regular_df, hot_df = add_row_number_in_parts(
        df, ["key"], ["position"], "turn", apart=["side"]
    )
    assert_rows(regular_df.union(hot_df), "key side turn position", *expected)
    assert set(collect_rows(hot_df, "key")) == {(0,), (None,)}


def test_new_ids_are_consecutive_and_existing_ids_are_preserved(spark):
    df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS row", "if(id % 2 = 0, id, NULL) AS id"
    )
    id_by_row = dict(
        collect_rows(
            with_new_ids(df, "id", max_id_subquery("id", df, spark.range(500)), ["row"])
        ).keys()
    )
    assert all(
        row_id == row if row % 2 == 0 else row_id == 500 + row // 2
        for row, row_id in id_by_row.items()
    )
    assert len(set(id_by_row.values())) == 100


def test_new_ids_stay_unique_after_task_retries(spark, as_if_large):
    def fail_odd_partitions_once(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 2:
            raise ConnectionError("The task's executor is gone.")

    df = spark.range(0, 400, 1, 4).mapInArrow(fail_odd_partitions_once, "id bigint")
    rows = collect_rows(materialize(with_new_ids(df, "new_id", F.lit(-7), ["id"])))
    assert sorted(row_id for row_id, _ in rows.elements()) == list(range(400))
    assert len({new_id for _, new_id in rows if new_id > 0}) == 400


def test_top_per_group_prefers_non_null_and_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        group=[1, 1, 1, 2, 2, 3],
        value=["b", "a", "c", None, "z", None],
        n=[2, 2, 1, 9, 1, 4],
    )
    assert_rows(
        top_per_group(df, ["group"], "value", "n"),
        "group value n",
        (1, "a", 2),
        (2, "z", 1),
        (3, None, 4),
    )


def test_top_per_group_with_ties_keeps_ties_for_null_group_key(spark):
    df = table(
        spark,
        group=[None, None, None, 2, 2],
        value=["b", "a", "c", None, "z"],
        n=[2, 2, 1, 9, 1],
    )
    ties_df = top_per_group_with_ties(df, ["group"], "value", "n", "ties")
    assert_rows(
        ties_df, "group value ties", (None, "a", 2), (None, "b", 2), (2, None, 1)
    )


def test_connected_components_match_naive_set_merging(spark, monkeypatch):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(1300, 1600), 2)) for _ in range(150)]
    edges = chain_edges + star_edges + random_edges
    expected_by_node = {node: frozenset([node]) for node in range(1600)}
    for src, dst in edges:
        merged = expected_by_node[src] | expected_by_node[dst]
        expected_by_node.update(dict.fromkeys(merged, merged))

    contract_calls = []
    original_contract = graph._contract
    monkeypatch.setattr(
        graph,
        "_contract",
        lambda *dfs: contract_calls.append(1) or original_contract(*dfs),
    )
    srcs, dsts = zip(*edges)
    result_df = graph.find_connected_components(
        spark.range(1600).toDF("node"), table(spark, node=srcs, neighbour=dsts)
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(result_df):
        nodes_by_component[component].add(node)
    assert Counter(map(frozenset, nodes_by_component.values())) == Counter(
        set(expected_by_node.values())
    )
    assert len(contract_calls) < 15


def test_row_hashes_distinguish_nulls_empty_strings_and_column_positions(spark):
    values = [None, "", "null", "a", "ab", "b", '","', "a,b"]
    pairs = [(left, right) for left in values for right in values]
    df = table(
        spark, one=[left for left, _ in pairs], other=[right for _, right in pairs]
    )
    for hash_expr in (
        row_digest(df.columns),
        *row_fingerprint(df.columns, "hash").values(),
    ):
        assert len(collect_rows(df.selectExpr(hash_expr))) == len(pairs)
