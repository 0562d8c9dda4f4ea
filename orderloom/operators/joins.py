"""Lookup joins for large DataFrames, with salting for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import all_of, any_of, comma_separated
from orderloom.operators.skew import (
    detect_hot_keys,
    is_small,
    key_hash,
    iter_frequent_keys,
)
from orderloom.session import create_integer_df
from orderloom.storage.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Add this to `spread_by` when the input may contain duplicates, so identical rows are spread across shards
# too. Spark treats it as non-deterministic, which blocks predicate pushdown through the join.
INPUT_PARTITION_ID = "spark_partition_id()"
# Maximum number of (index, 64-bit word) rows in a bitmap filter, regardless of the number of keys.
SIEVE_WORDS = 2**21


@dataclass(frozen=True)
class Lookup:
    """A table to join on identically named columns. Columns in `null_safe` use null-safe equality."""

    table: DataFrame
    on: Sequence[str]
    how: JoinType = "inner"
    null_safe: Collection[str] = ()
    # Post-join transform, e.g. to drop columns that later joins don't need.
    then: Callable[[DataFrame], DataFrame] | None = None
    # Deduplicate the lookup table, reusing the join's shuffle instead of adding another.
    distinct: bool = False


def look_up(
    rows: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str] = (),
    compute_once: bool = False,
) -> DataFrame:
    """Join each lookup in order. All join keys must be columns of `rows` itself.

    - Small lookup: left to Spark, which broadcasts it after its own size check.
    - Large lookup, small input: the lookup is pruned to the input's keys, so it is scanned but not shuffled.
    - Large lookup, large input: uses `salted_join` on the input's hot keys. Adaptive query execution is
      not enough, as it cannot split a skewed join whose lookup side was just aggregated on the join key.

    The last two cases rescan the key columns of `rows`. Set `compute_once` if the input comes from
    shuffles or streaming state, so that it is materialized first whenever it would be read twice.
    """
    if all(is_small(lookup.table) for lookup in lookups):
        return reduce(join, lookups, rows)
    if compute_once:
        rows = materialize(rows)
    return look_up_parts(rows, [rows], lookups, spread_by)[0]


def look_up_parts(
    rows: DataFrame,
    parts: Sequence[DataFrame],
    lookups: Sequence[Lookup],
    spread_by: Sequence[str],
) -> list[DataFrame]:
    """Apply `look_up` to several subsets of `rows`, sharing one key scan and therefore the lookup-side shuffles."""
    large_indices = [
        index for index, lookup in enumerate(lookups) if not is_small(lookup.table)
    ]
    if not large_indices or is_small(rows):
        pruned = [
            _prune_lookup(lookup, rows) if index in large_indices else lookup
            for index, lookup in enumerate(lookups)
        ]
        return [reduce(join, pruned, part) for part in parts]
    shards = dict(
        zip(
            large_indices,
            detect_hot_keys(rows, *(lookups[index].on for index in large_indices)),
        )
    )
    for index, lookup in enumerate(lookups):
        parts = [
            salted_join(part, lookup, shards.get(index, {}), spread_by)
            for part in parts
        ]
    return list(parts)


def look_up_wide(
    rows: DataFrame,
    parts: Sequence[DataFrame],
    lookups: Sequence[Lookup],
    spread_by: Sequence[str],
) -> list[DataFrame]:
    """Apply `look_up_parts` with independent lookups to wide rows that are cheaper to rescan than to shuffle.

    If a lookup is too large to broadcast, its most frequently referenced rows are still broadcast. Input rows
    with those keys are joined map-side, and only the long tail is shuffled.
    """
    branch_results = []
    for branch in product(
        *(_split_by_key_frequency(rows, lookup) for lookup in lookups)
    ):
        filters = [key_filter for key_filter, _ in branch if key_filter]
        filtered, *filtered_parts = (reduce(join, filters, df) for df in (rows, *parts))
        branch_results.append(
            look_up_parts(
                filtered,
                filtered_parts,
                order_broadcasts_last([subset for _, subset in branch]),
                spread_by,
            )
        )
    return [union_all(part_results) for part_results in zip(*branch_results)]


def order_broadcasts_last(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Order independent lookups with broadcast joins last, so the columns they add are not shuffled."""
    return sorted(lookups, key=lambda lookup: is_small(lookup.table))


def combine_lookups(rows: DataFrame, first: Lookup, second: Lookup) -> list[Lookup]:
    """Combine two large inner or left lookups into one with a composite key, saving a shuffle of `rows`.

    Useful when the keys are correlated and form few distinct pairs. If any input is small, both are returned as is.
    """
    if any(map(is_small, (rows, first.table, second.table))):
        return [first, second]
    on = [*first.on, *second.on]
    combined = look_up(
        rows.select(*on).distinct(), first, second, spread_by=on, compute_once=True
    )
    return [Lookup(combined, on, null_safe=on)]


def build_duplicates_lookup(rows: DataFrame, column: str) -> Lookup:
    """Build a lookup of the duplicate values in `column`. No other columns are shuffled."""
    return Lookup(
        materialize(rows.groupBy(column).count().filter("count > 1").select(column)),
        [column],
    )


def bitmap_filter(
    rows: DataFrame, *lookups: Lookup, besides: str = "false"
) -> DataFrame:
    """Keep rows that may match any lookup or that satisfy `besides`, without shuffling them.

    Each lookup's keys are hashed into a bounded bitmap that is applied map-side. False positives are
    possible, so an exact join must follow. Small inputs are returned unfiltered.
    """
    if is_small(rows):
        return rows
    joined, may_match = _with_bitmaps(rows, lookups)
    return joined.filter(any_of([may_match, besides])).select(*rows.columns)


def with_bitmap_flag(rows: DataFrame, name: str, *lookups: Lookup) -> DataFrame:
    """Add a boolean column flagging rows whose key is in any lookup. False positives are possible."""
    joined, may_match = _with_bitmaps(rows, lookups)
    return joined.selectExpr(*rows.columns, f"{may_match} IS TRUE AS {name}")


def split_by_bitmap(rows: DataFrame, lookup: Lookup) -> list[DataFrame]:
    """Split rows into possible matches and definite non-matches for the lookup, without shuffling them."""
    joined, may_match = _with_bitmaps(rows, [lookup])
    return [
        joined.filter(f"{may_match} IS {outcome}").select(*rows.columns)
        for outcome in ("TRUE", "NOT TRUE")
    ]


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: Literal["left", "left_anti"] = "left",
) -> DataFrame:
    """Join when few rows are expected to match. Scans `rows` twice, but shuffles only the candidate matches."""
    if is_small(rows) or is_small(table):
        return rows.join(table, list(on), how)
    candidates, unmatched = split_by_bitmap(rows, Lookup(table, on))
    return candidates.join(table, list(on), how).unionByName(
        unmatched, allowMissingColumns=True
    )


def matching(
    rows: DataFrame,
    selective_lookup: Lookup,
    *other_lookups: Lookup,
    spread_by: Sequence[str],
) -> DataFrame:
    """Apply `look_up` with a selective inner or semi join first, using a bitmap to drop rows before the shuffle."""
    return look_up(
        bitmap_filter(rows, selective_lookup),
        selective_lookup,
        *other_lookups,
        spread_by=spread_by,
        compute_once=not is_small(rows),
    )


def join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Join a lookup without salting. Use for keys that cannot be skewed."""
    table = (
        lookup.table.repartition(*lookup.on).distinct()
        if lookup.distinct
        else lookup.table
    )
    if lookup.null_safe:
        aliases = {column: f"_lookup_{column}" for column in lookup.on}
        condition = all_of(
            f"{left} {'<=>' if left in lookup.null_safe else '='} {right}"
            for left, right in aliases.items()
        )
        joined = rows.join(
            table.withColumnsRenamed(aliases), F.expr(condition), lookup.how
        ).drop(*aliases.values())
    else:
        joined = rows.join(table, list(lookup.on), lookup.how)
    return lookup.then(joined) if lookup.then else joined


def salted_join(
    rows: DataFrame, lookup: Lookup, shards: Mapping[int, int], spread_by: Sequence[str]
) -> DataFrame:
    """Join by salting each hot key's rows across shards and replicating its lookup rows to every shard.

    `shards` comes from `detect_hot_keys`. The salt is a hash of `spread_by`, or of `INPUT_PARTITION_ID` if empty.
    Unlike a random salt, both are stable across task retries.
    """
    if not shards:
        return join(rows, lookup)
    _check_key_types(rows, lookup)
    # At most two rows per shuffle partition; see `detect_hot_keys`.
    hot_keys = F.broadcast(
        create_integer_df(rows.sparkSession, ["_key_hash", "_shards"], shards.items())
    )
    shard_count = "coalesce(_shards, 1)"
    table = lookup.table
    if lookup.distinct:
        # Deduplicate hot-key rows first to avoid replicating duplicates to every shard.
        is_hot = f"{key_hash(lookup.on)} IN ({comma_separated(f'{value}L' for value in shards)})"
        table = table.filter(f"NOT {is_hot}").union(table.filter(is_hot).distinct())

    def with_shard(df: DataFrame, shard_expr: str) -> DataFrame:
        joined = df.join(hot_keys, F.expr(f"{key_hash(lookup.on)} = _key_hash"), "left")
        return joined.selectExpr(*df.columns, f"{shard_expr} AS _shard")

    salted = with_shard(
        rows,
        f"pmod(xxhash64({comma_separated(spread_by or [INPUT_PARTITION_ID])}), {shard_count})",
    )
    replicated = with_shard(table, f"explode(sequence(0L, {shard_count} - 1))")
    return join(
        salted, replace(lookup, table=replicated, on=[*lookup.on, "_shard"])
    ).drop("_shard")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(column: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with each one's label."""
    return union_all(
        [
            df.selectExpr(f"'{label}' AS {column}", "*")
            for label, df in dfs_by_label.items()
        ]
    )


def _with_bitmaps(rows: DataFrame, lookups: Sequence[Lookup]) -> tuple[DataFrame, str]:
    """Return the rows joined to each lookup's bitmap word, and a predicate testing whether any bitmap matches."""
    joined, predicates = rows, ["false"]
    for index, lookup in enumerate(lookups):
        _check_key_types(rows, lookup)
        word = f"pmod(shiftright({key_hash(lookup.on)}, 6), {SIEVE_WORDS})"
        bit = f"int({key_hash(lookup.on)} & 63)"
        bits = lookup.table.selectExpr(
            f"{word} AS _word_{index}", f"shiftleft(1L, {bit}) AS _bit"
        )
        bitmap = bits.groupBy(f"_word_{index}").agg(
            F.expr(f"bit_or(_bit) AS _bits_{index}")
        )
        joined = joined.join(
            F.broadcast(bitmap), F.expr(f"{word} = _word_{index}"), "left"
        )
        predicates.append(f"getbit(_bits_{index}, {bit}) = 1")
    return joined, any_of(predicates)


def _split_by_key_frequency(
    rows: DataFrame, lookup: Lookup
) -> list[tuple[Lookup | None, Lookup]]:
    """Return (input filter, lookup) pairs for frequent and infrequent keys, or `[(None, lookup)]` if not split."""
    frequent_rows = (
        None
        if is_small(lookup.table) or is_small(rows)
        else _materialize_frequent_rows(rows, lookup)
    )
    if frequent_rows is None:
        return [(None, lookup)]
    frequent_filter = Lookup(
        frequent_rows.select(*lookup.on), lookup.on, "left_semi", lookup.null_safe
    )
    infrequent_filter = replace(frequent_filter, how="left_anti")
    return [
        (frequent_filter, replace(lookup, table=frequent_rows, distinct=False)),
        (
            infrequent_filter,
            replace(lookup, table=join(lookup.table, infrequent_filter)),
        ),
    ]


def _materialize_frequent_rows(rows: DataFrame, lookup: Lookup) -> DataFrame | None:
    """Materialize the lookup rows for frequent keys, so Spark bases its broadcast decision on their actual size."""
    for keys in iter_frequent_keys(rows, lookup.on, lookup.table):
        matched = join(
            lookup.table,
            Lookup(F.broadcast(keys), lookup.on, "left_semi", lookup.null_safe),
        )
        frequent_rows = materialize(matched.distinct() if lookup.distinct else matched)
        if is_small(frequent_rows):
            return frequent_rows
    return None


def _prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    key_filter = replace(
        lookup,
        table=rows.select(*lookup.on),
        how="left_semi",
        then=None,
        distinct=False,
    )
    return replace(lookup, table=join(lookup.table, key_filter))


def _check_key_types(rows: DataFrame, lookup: Lookup) -> None:
    for column in lookup.on:
        if (
            rows.schema[column].dataType.simpleString()
            != lookup.table.schema[column].dataType.simpleString()
        ):
            raise TypeError(
                f"{column} must have one type on both sides, or equal keys would hash apart."
            )
