"""Deduplicate dimension rows by natural key, keeping the row with the smallest id."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.rows import any_of, exprs
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import F_ORDER, with_audit_columns, required_field
from orderloom.session import run_together
from orderloom.sources.tables import Tables
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import Snapshot, Store
from orderloom.warehouse.dimensions import DIMENSIONS, Dimension

REPAIRED_FACTS = with_audit_columns(F_ORDER, required_field("repointed", BooleanType()))


def map_duplicate_ids(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate row's id to its replacement in `surviving_<id>`."""
    surviving_id_column = f"surviving_{dimension.id}"
    valid_rows = dimension_df.filter(dimension.has_key)
    key_counts = valid_rows.groupBy(*dimension.key).agg(
        *exprs(f"min({dimension.id}) AS {surviving_id_column}", "count(*) AS copies")
    )
    duplicates = look_up(
        valid_rows,
        dimension.by_key(key_counts.filter("copies > 1")),
        spread_by=[dimension.id],
    )
    return duplicates.filter(f"{dimension.id} <> {surviving_id_column}").select(
        dimension.id, surviving_id_column
    )


def map_all_duplicate_ids(warehouse: Tables) -> dict[str, DataFrame]:
    """Return the result of `map_duplicate_ids` for each dimension, keyed by id column name."""
    return {
        dimension.id: materialize_if_large(
            map_duplicate_ids(warehouse.read(dimension.table), dimension)
        )
        for dimension in DIMENSIONS
    }


def repoint_facts(facts: DataFrame, folds: Mapping[str, DataFrame]) -> DataFrame:
    """Remap foreign keys using the result of `map_all_duplicate_ids`, and flag the affected facts as `repointed`."""
    lookups = [
        Lookup(id_mapping, [column], "left") for column, id_mapping in folds.items()
    ]
    is_repointed = any_of(f"surviving_{column} IS NOT NULL" for column in folds)
    id_exprs = {column: f"coalesce(surviving_{column}, {column})" for column in folds}
    return look_up(facts, *lookups, spread_by=["order_id"]).selectExpr(
        *(f"{id_exprs.get(column, column)} AS {column}" for column in F_ORDER.columns),
        f"{is_repointed} AS repointed",
    )


def repair_duplicates(
    warehouse: Tables, store: Store, repair_time: datetime
) -> Snapshot:
    """Publish the deduplicated dimensions and the remapped fact table. No facts are added or removed.

    The next mart update reassigns a duplicate customer's orders to the surviving customer.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        id_mappings = map_all_duplicate_ids(warehouse)
        load_time = F.expr(
            f"if(repointed, {timestamp_literal(repair_time)}, load_dttm)"
        )
        outputs = [
            (
                REPAIRED_FACTS,
                repoint_facts(warehouse.read(F_ORDER), id_mappings).withColumn(
                    "load_dttm", load_time
                ),
            )
        ]
        for dimension in DIMENSIONS:
            deduplicated = warehouse.read(dimension.table).join(
                id_mappings[dimension.id], dimension.id, "left_anti"
            )
            outputs.append((dimension.table, deduplicated))
        run_together(
            store.spark, [partial(draft.replace, table, df) for table, df in outputs]
        )
    return draft.publish()
