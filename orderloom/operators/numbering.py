"""Row numbering and surrogate id generation without a sequence or a single-partition sort of large tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import comma_separated
from orderloom.operators.joins import Lookup, join, union_all
from orderloom.operators.skew import detect_hot_keys, is_small, key_hash
from orderloom.storage.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
_POSITION_MASK = 2**_POSITION_BITS - 1


def max_id_subquery(column: str, *dfs: DataFrame) -> Column:
    """Return a scalar subquery for the maximum id across the DataFrames, or 0 if they are all empty."""
    return (
        union_all([df.select(column) for df in dfs])
        .selectExpr(f"coalesce(max({column}), 0)")
        .scalar()
    )


def with_new_ids(
    df: DataFrame,
    column: str,
    max_id: Column,
    order_by: Sequence[str],
    wanted: str = "true",
) -> DataFrame:
    """Assign consecutive positive ids above `max_id` to rows that have no id and match the `wanted` predicate.

    Ids follow `order_by` and depend only on row values, not on data size, partitioning or task retries.
    """
    if column not in df.columns:
        df = df.selectExpr("*", f"bigint(NULL) AS {column}")
    flagged = df.selectExpr("*", f"NOT ({column} IS NULL AND {wanted}) AS _passed_over")
    order_by = ["_passed_over", *order_by]
    if is_small(df):
        # For data small enough to broadcast, a single task yields the same numbers with a third of the Spark jobs.
        numbered = flagged.selectExpr(
            "*", f"row_number() OVER (ORDER BY {comma_separated(order_by)}) AS _number"
        )
    else:
        numbered = add_global_row_number(flagged, order_by, "_number")
    new_id = F.greatest(max_id, F.lit(0)) + F.expr("if(_passed_over, NULL, _number)")
    return numbered.withColumn(column, F.coalesce(column, new_id)).drop(
        "_passed_over", "_number"
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a gapless global row number starting at 1, in ascending order with nulls first.

    The rows are range-sorted and materialized to fix the partition boundaries. Each partition is then
    offset by the total row count of the preceding partitions. Only the partition sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "monotonically_increasing_id() AS _position"
        )
    )
    partition_id = f"int(shiftright(_position, {_POSITION_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({comma_separated(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{offset_expr} + (_position & {_POSITION_MASK}) AS {output_col}"
    )


def add_row_number_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a row number starting at 1 for each key, in ascending order with nulls first."""
    return union_all(add_row_number_in_parts(df, key, order_by, output_col))


def add_row_number_in_parts(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    apart: Sequence[str] = (),
) -> list[DataFrame]:
    """Like `add_row_number_by_key`, but also group by the `apart` columns and return up to two DataFrames.

    The first holds the non-skewed keys, which are numbered with a window and stay partitioned by `key`.
    A window would sort each hot key in a single task, so the second holds the hot keys, range-sorted
    across the cluster. Both strategies produce the same row numbers.
    """
    group_cols = [*key, *apart]

    def number_with_window(subset: DataFrame) -> DataFrame:
        row_number = f"row_number() OVER (PARTITION BY {comma_separated(group_cols)} ORDER BY {comma_separated(order_by)})"
        return subset.repartition(*key).selectExpr(
            "*", f"bigint({row_number}) AS {output_col}"
        )

    def number_with_range_sort(subset: DataFrame) -> DataFrame:
        # Use the input partition id as the last sort column so that even tied rows span several range partitions.
        with_partition_id = subset.selectExpr("*", "spark_partition_id() AS _task")
        ranked = add_global_row_number(
            with_partition_id, [*group_cols, *order_by, "_task"], "serial"
        )
        # One row per hot key and combination of `apart` values.
        group_offsets = F.broadcast(
            ranked.groupBy(*group_cols).agg(F.expr("min(serial) AS _first"))
        )
        numbered = join(ranked, Lookup(group_offsets, group_cols, null_safe=group_cols))
        return numbered.selectExpr(*df.columns, f"serial - _first + 1 AS {output_col}")

    hot_keys = {} if is_small(df) else detect_hot_keys(df, key)[0]
    if not hot_keys:
        return [number_with_window(df)]
    is_hot = f"{key_hash(key)} IN ({comma_separated(f'{hash_value}L' for hash_value in hot_keys)})"
    return [
        number_with_window(df.filter(f"NOT {is_hot}")),
        number_with_range_sort(df.filter(is_hot)),
    ]
