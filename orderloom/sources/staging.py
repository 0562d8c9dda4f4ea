"""Define the four sources and union them into the 19-column staging schema.

To add a source, declare its tables in `schemas` and add one entry to `SOURCES`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderloom import schemas
from orderloom.functions.rows import (
    any_null,
    alias_exprs,
    null_column_names,
    row_fingerprint,
)
from orderloom.operators.joins import (
    INPUT_PARTITION_ID,
    Lookup,
    look_up,
    look_up_wide,
    build_duplicates_lookup,
    bitmap_filter,
    order_broadcasts_last,
    split_by_bitmap,
    union_all,
    union_labelled,
)
from orderloom.operators.skew import is_small, key_hash
from orderloom.schemas import STAGING, Table
from orderloom.session import run_together
from orderloom.sources.tables import Tables


class SourceLookup(NamedTuple):
    """A lookup table referenced by a source's orders, and its join keys."""

    table: Table
    on: tuple[str, ...]


@dataclass(frozen=True)
class Source:
    name: str
    orders: Table
    lookups: tuple[SourceLookup, ...] = ()

    @property
    def tables(self) -> list[Table]:
        return [self.orders, *(lookup.table for lookup in self.lookups)]


LISTING_KEY = ("product_id", "craftsman_id")
# Columns that distribute a source's orders in a salted join. Order ids alone are not unique.
ORDER_AND_PARTITION_KEY = ("order_id", INPUT_PARTITION_ID)

SRC1 = Source("src1", schemas.SRC1_ORDERS)
SRC2 = Source(
    "src2", schemas.SRC2_ORDERS, (SourceLookup(schemas.SRC2_LISTINGS, LISTING_KEY),)
)
SRC3 = Source(
    "src3",
    schemas.SRC3_ORDERS,
    (
        SourceLookup(schemas.SRC3_CRAFTSMEN, ("craftsman_id",)),
        SourceLookup(schemas.SRC3_CUSTOMERS, ("customer_id",)),
    ),
)
EXT = Source(
    "ext", schemas.EXT_ORDERS, (SourceLookup(schemas.EXT_CUSTOMERS, ("customer_id",)),)
)
SOURCES = (SRC1, SRC2, SRC3, EXT)
SOURCE_TABLES = tuple(table for source in SOURCES for table in source.tables)
STAGING_COLUMNS = tuple(STAGING.columns)
# Staging columns present in every source's orders table before any join.
_COMMON_ORDER_COLUMNS = tuple(
    name
    for name in STAGING_COLUMNS
    if all(name in source.orders.columns for source in SOURCES)
)

# A staged order with a null in any of these columns cannot be matched to the dimensions or an existing fact.
REQUIRED_FOR_FACT = (
    "order_created_date",
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_price",
    "customer_name",
    "customer_email",
)
IS_REJECTED = any_null(REQUIRED_FOR_FACT)

# A row-wise projection that prunes the given table's craftsman, product or customer attributes. Ids are unchanged.
TablePruner = Callable[[DataFrame, Table], DataFrame]


def unshortened(rows: DataFrame, table: Table) -> DataFrame:
    return rows


def exported_values(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Union `columns` from every source table that has them all, giving a superset of staged values without a join."""
    matching_tables = [
        table for table in SOURCE_TABLES if set(columns) <= set(table.columns)
    ]
    return union_all([tables.read(table).select(*columns) for table in matching_tables])


def conform(
    tables: Tables, source: Source, columns: Sequence[str] = STAGING_COLUMNS
) -> DataFrame:
    """Conform a source's orders to the requested staging columns, dropping orders with no matching lookup row.

    Lookups are pruned to the required columns and deduplicated before the join to prevent
    fan-out from duplicate rows.
    """
    lookups = _build_lookups(tables, source, columns)
    return look_up(
        tables.read(source.orders), *lookups, spread_by=ORDER_AND_PARTITION_KEY
    ).selectExpr(*columns)


def union_source_rows(
    tables: Tables, columns: Sequence[str] = STAGING_COLUMNS
) -> DataFrame:
    """Union the rows of all sources with a `source` name column, keeping duplicates.

    Jobs that are unaffected by duplicates can use this to avoid the cost of deduplication.
    """
    return union_labelled(
        "source", {source.name: conform(tables, source, columns) for source in SOURCES}
    )


def staged_rows(tables: Tables, shorten: TablePruner = unshortened) -> DataFrame:
    """Union and deduplicate the rows of all sources, leaving values unchanged.

    Lookups are deduplicated, so duplicate rows can only come from orders that match on `_COMMON_ORDER_COLUMNS`.
    These candidates are found by hashing those columns, and only they are shuffled for a full-row comparison.
    Orders with hot listing, craftsman or customer keys also avoid the shuffle in their lookup joins.

    Jobs that don't need the full text columns can pass `shorten` to prune the distinct rows. Orders known to be
    unique are then pruned before their joins, which keeps their text columns out of every shuffle.
    """
    orders = {source: tables.read(source.orders) for source in SOURCES}
    if all(map(is_small, orders.values())):
        return shorten(
            union_all([conform(tables, source) for source in SOURCES]).distinct(),
            STAGING,
        )
    hashed_orders = {
        source: rows.selectExpr("*", f"{key_hash(_COMMON_ORDER_COLUMNS)} AS outline")
        for source, rows in orders.items()
    }
    duplicate_hashes = build_duplicates_lookup(
        union_all([rows.select("outline") for rows in hashed_orders.values()]),
        "outline",
    )

    def split_and_join(source: Source) -> list[DataFrame]:
        lookups = _build_lookups(tables, source, STAGING_COLUMNS)
        candidate_df, unique_df = split_by_bitmap(
            hashed_orders[source], duplicate_hashes
        )
        splits = [candidate_df, shorten(unique_df, source.orders)]
        candidate_df, unique_df = look_up_wide(
            orders[source], splits, lookups, ORDER_AND_PARTITION_KEY
        )
        return [
            candidate_df.select(*STAGING_COLUMNS),
            reduce(shorten, source.tables[1:], unique_df),
        ]

    splits_by_source = run_together(
        tables.spark, [partial(split_and_join, source) for source in SOURCES]
    )
    candidate_dfs, unique_dfs = zip(*splits_by_source)
    deduplicated_df = shorten(union_all(candidate_dfs).distinct(), STAGING)
    return union_all(
        [*(df.select(*deduplicated_df.columns) for df in unique_dfs), deduplicated_df]
    )


def rejected_rows(tables: Tables) -> DataFrame:
    """Return the `staged_rows` that cannot be loaded as facts. Valid orders with valid lookup rows skip the join."""

    def any_required_null(table: Table) -> str:
        return any_null(
            column for column in REQUIRED_FOR_FACT if column in table.columns
        )

    def find_rejects(source: Source) -> DataFrame:
        invalid_lookups = [
            Lookup(tables.read(table).filter(any_required_null(table)), join_keys)
            for table, join_keys in source.lookups
        ]
        candidate_df = bitmap_filter(
            tables.read(source.orders),
            *invalid_lookups,
            besides=any_required_null(source.orders),
        )
        lookups = _build_lookups(tables, source, STAGING_COLUMNS)
        joined_df = look_up(
            candidate_df, *lookups, spread_by=ORDER_AND_PARTITION_KEY, compute_once=True
        )
        return joined_df.filter(IS_REJECTED).selectExpr(*STAGING_COLUMNS)

    return union_all([find_rejects(source) for source in SOURCES]).distinct()


def project_with_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` plus a `row_fingerprint` of the remaining staging columns, so distinct rows stay distinct."""
    remaining_columns = [
        column
        for column in rows.columns
        if column in STAGING_COLUMNS and column not in columns
    ]
    return rows.selectExpr(
        *columns, *alias_exprs(row_fingerprint(remaining_columns, "others"))
    )


def with_reject_reasons(staged_df: DataFrame) -> DataFrame:
    """Add `null_columns`, which lists the required columns that are null and is empty for valid orders."""
    return staged_df.selectExpr(
        "*", f"{null_column_names(REQUIRED_FOR_FACT)} AS null_columns"
    )


def _build_lookups(
    tables: Tables, source: Source, columns: Sequence[str]
) -> list[Lookup]:
    def build_pruned_lookup(table: Table, join_keys: Sequence[str]) -> Lookup:
        selected_columns = [
            name for name in table.columns if name in (*join_keys, *columns)
        ]
        return Lookup(
            tables.read(table).select(selected_columns), join_keys, distinct=True
        )

    return order_broadcasts_last(
        [build_pruned_lookup(table, join_keys) for table, join_keys in source.lookups]
    )
