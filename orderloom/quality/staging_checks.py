"""Checks on the unioned sources for conflicts that would make a merge ambiguous."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import (
    any_of,
    exprs,
    alias_exprs,
    names_where,
    row_fingerprint,
)
from orderloom.functions.status import NORMALIZED_STATUS
from orderloom.operators.joins import (
    INPUT_PARTITION_ID,
    Lookup,
    matching,
    with_bitmap_flag,
)
from orderloom.operators.skew import is_small, key_hash, materialize_if_large
from orderloom.schemas import Table
from orderloom.session import run_together
from orderloom.sources.staging import (
    IS_REJECTED,
    SOURCES,
    TablePruner,
    exported_values,
    project_with_fingerprint,
    unshortened,
)
from orderloom.sources.tables import Tables
from orderloom.storage.scratch import materialize
from orderloom.warehouse.dimensions import (
    DIMENSIONS,
    Dimension,
    get_embedded_dimensions,
)
from orderloom.warehouse.entities import ENTITY_KEY, aggregate_variants
from orderloom.warehouse.facts import NATURAL_FACT_KEY
from orderloom.warehouse.key_codes import code_column, code_of

SOURCE_FLAG_COLUMNS = [f"in_{source.name}" for source in SOURCES]
# Aggregate expressions that flag which sources have a row in the group.
SOURCE_FLAG_EXPRESSIONS = [
    f"bool_or(source = '{source.name}') AS in_{source.name}" for source in SOURCES
]


def with_source_flags(source_rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per staged row, with `columns` and the `SOURCE_FLAG_COLUMNS` marking which sources contain it."""
    fingerprinted = project_with_fingerprint(source_rows, ["source", *columns])
    return fingerprinted.groupBy(*fingerprinted.drop("source").columns).agg(
        *exprs(*SOURCE_FLAG_EXPRESSIONS)
    )


def find_order_id_collisions(source_rows: DataFrame) -> DataFrame:
    """Find order IDs shared by different rows in the unioned sources, and list the sources involved."""
    staged = with_source_flags(source_rows, "order_id")
    id_counts = staged.groupBy("order_id").agg(
        *exprs(
            "count(*) AS row_count",
            *(f"bool_or({flag}) AS {flag}" for flag in SOURCE_FLAG_COLUMNS),
        )
    )
    return id_counts.filter("row_count > 1").selectExpr(
        "order_id",
        "row_count",
        " + ".join(f"int({flag})" for flag in SOURCE_FLAG_COLUMNS) + " AS source_count",
        names_where(
            {source.name: flag for source, flag in zip(SOURCES, SOURCE_FLAG_COLUMNS)}
        )
        + " AS sources",
    )


def build_conflict_pruner(tables: Tables) -> TablePruner:
    """Build a pruner for `dimension_conflicts` that nulls out entities with the same attributes in all source tables.

    Most entities qualify and cannot conflict. The rest are identified by hash to avoid shuffling string columns.
    """
    if all(is_small(tables.read(source.orders)) for source in SOURCES):
        return unshortened

    def build_conflict_lookup(dimension: Dimension) -> Lookup:
        fingerprint_exprs = row_fingerprint(dimension.attributes, "attributes")
        source_values = exported_values(
            tables, [*dimension.key, *dimension.attributes]
        ).filter(dimension.has_key)
        by_key_code = source_values.selectExpr(
            code_of(dimension), *alias_exprs(fingerprint_exprs)
        ).groupBy(code_column(dimension))
        has_conflict = any_of(
            f"min({name}) < max({name})" for name in fingerprint_exprs
        )
        conflicting_codes = (
            by_key_code.agg(F.expr(f"{has_conflict} AS differ"))
            .filter("differ")
            .drop("differ")
        )
        return Lookup(materialize(conflicting_codes), conflicting_codes.columns)

    conflict_lookups = dict(
        zip(
            DIMENSIONS,
            run_together(
                tables.spark,
                [partial(build_conflict_lookup, dim) for dim in DIMENSIONS],
            ),
        )
    )

    def nullify_consistent_entities(df: DataFrame, table: Table) -> DataFrame:
        for dimension in get_embedded_dimensions(table):
            flagged = with_bitmap_flag(
                df.selectExpr("*", code_of(dimension)),
                "disputed",
                conflict_lookups[dimension],
            )
            masked_columns = {
                name: F.expr(f"if(disputed, {name}, NULL)")
                for name in (*dimension.key, *dimension.attributes)
            }
            df = flagged.withColumns(masked_columns).select(*df.columns)
        return df

    return nullify_consistent_entities


def dimension_conflicts(staged: DataFrame) -> DataFrame:
    """Return natural keys that have more than one combination of attribute values."""
    variants_by_key = aggregate_variants(staged, "count(*) AS row_count").groupBy(
        "dimension", *ENTITY_KEY
    )
    return variants_by_key.agg(
        *exprs("count(*) AS variant_count", "sum(row_count) AS row_count")
    ).filter("variant_count > 1")


def find_fact_conflicts(source_rows: DataFrame) -> DataFrame:
    """Find merge keys shared by multiple staged orders, with their distinct order ID and state counts.

    Multiple distinct aggregations multiply the number of shuffled rows. Most keys occur only once,
    so those are filtered out first using only their hashes.
    """
    comparison_columns = [
        *NATURAL_FACT_KEY,
        "order_id",
        "order_completion_date",
        "order_status",
    ]
    valid_rows = project_with_fingerprint(
        source_rows.filter(f"NOT {IS_REJECTED}"), comparison_columns
    )
    orders = materialize_if_large(
        valid_rows.selectExpr("*", f"{key_hash(NATURAL_FACT_KEY)} AS hash")
    )
    duplicate_hashes = materialize(
        orders.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = matching(
        orders,
        Lookup(duplicate_hashes, ["hash"], "left_semi"),
        spread_by=["order_id", INPUT_PARTITION_ID],
    ).distinct()
    agg_exprs = exprs(
        "count(*) AS row_count",
        "count(DISTINCT order_id) AS order_id_count",
        f"count(DISTINCT struct(order_completion_date, {NORMALIZED_STATUS})) AS state_count",
    )
    return candidates.groupBy(*NATURAL_FACT_KEY).agg(*agg_exprs).filter("row_count > 1")
