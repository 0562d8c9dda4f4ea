"""Key codes: 64-bit hashes of natural keys, used to join orders to dimensions without shuffling text columns.

Codes are used as join keys only after the natural keys have been checked for hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from orderloom.operators.joins import JoinType, Lookup
from orderloom.operators.skew import key_hash
from orderloom.schemas import Table
from orderloom.session import run_together
from orderloom.storage.scratch import materialize
from orderloom.warehouse.dimensions import (
    Dimension,
    get_embedded_dimensions,
    get_surviving_ids,
)


def code_column(dimension: Dimension) -> str:
    return f"{dimension.entity}_code"


def code_of(dimension: Dimension) -> str:
    """Return the SQL expression for a row's key code, which is null if the natural key is invalid."""
    return f"if({dimension.has_key}, {key_hash(dimension.key)}, NULL) AS {code_column(dimension)}"


def with_codes(rows: DataFrame, table: Table) -> DataFrame:
    """Add a key code column for each dimension whose natural key is in `table`."""
    return rows.selectExpr("*", *map(code_of, get_embedded_dimensions(table)))


def map_key_codes_to_ids(
    key_lookups: Mapping[Dimension, DataFrame],
    get_source_values: Callable[[Sequence[str]], DataFrame] | None,
) -> dict[Dimension, DataFrame]:
    """For each dimension, map the codes of existing and source keys to their surrogate keys, or null if unmatched.

    Dimensions with a hash collision are omitted. `get_source_values` returns all values the orders may
    have in the given columns. It can be None if `key_lookups` already covers all their valid keys.
    """

    def build_code_mapping(dimension: Dimension, keys: DataFrame) -> DataFrame | None:
        if get_source_values is not None:
            keys = get_surviving_ids(
                keys.unionByName(
                    get_source_values(list(dimension.key)), allowMissingColumns=True
                ),
                dimension,
            )
        mapping = materialize(keys.selectExpr(code_of(dimension), dimension.id))
        return (
            mapping
            if mapping.groupBy(code_column(dimension))
            .count()
            .filter("count > 1")
            .isEmpty()
            else None
        )

    spark = next(iter(key_lookups.values())).sparkSession
    code_mappings = run_together(
        spark,
        [
            partial(build_code_mapping, dimension, keys)
            for dimension, keys in key_lookups.items()
        ],
    )
    return {
        dimension: mapping
        for dimension, mapping in zip(key_lookups, code_mappings)
        if mapping is not None
    }


def build_key_code_lookup(
    dimension: Dimension, code_mapping: DataFrame, how: JoinType
) -> Lookup:
    return Lookup(
        code_mapping.filter(f"{dimension.id} IS NOT NULL"),
        [code_column(dimension)],
        how,
    )
