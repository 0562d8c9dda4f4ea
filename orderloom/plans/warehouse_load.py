"""Load the sources into the warehouse: stage, merge the dimensions, merge the facts, publish."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import as_utc
from orderloom.operators.joins import union_labelled
from orderloom.operators.numbering import max_id_subquery
from orderloom.schemas import F_ORDER, STAGING, STAGING_REJECTS, Table
from orderloom.session import run_together
from orderloom.sources import staging
from orderloom.sources.tables import CatalogTables, Tables, check_types
from orderloom.storage import upkeep
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.store import Quarantine, Draft, Snapshot, Store
from orderloom.warehouse.dimensions import DIMENSIONS, Dimension, load_dimension
from orderloom.warehouse.facts import (
    build_facts,
    build_surrogate_key_lookups,
    read_latest_merge,
    merge_facts,
    write_merged_facts,
)

WAREHOUSE_TABLES = (*(dimension.table for dimension in DIMENSIONS), F_ORDER)


@dataclass(frozen=True)
class WarehouseLoad:
    """A single load of the full source exports into the warehouse published in `store`.

    If the store is empty, the load starts from the read-only `initial` tables when given, or from empty
    tables otherwise. Changes are not visible to readers until the load completes. Restarting an interrupted
    load with the same batch time resumes after its last completed step and assigns the same ids.
    New ids are consecutive. Tables in `catalog_names` are exposed under those names from this load onwards.
    """

    sources: Tables
    store: Store
    batch_time: datetime
    initial: Tables | None = None
    catalog_names: Mapping[str, str] = field(default_factory=dict)

    def run(self) -> Snapshot:
        return self.run_through("facts").publish()

    def run_through(self, last_step: str) -> Draft:
        """Run the steps up to and including `last_step` (`staging`, `dimensions` or `facts`) without publishing."""
        steps = {
            "staging": self._stage,
            "dimensions": self._merge_dimensions,
            "facts": self._merge_facts,
        }
        selected_steps = list(steps)[: list(steps).index(last_step) + 1]
        draft = self.store.draft(run=f"load-{as_utc(self.batch_time):%Y%m%dT%H%M%S%f}")
        upkeep.set_catalog_names(draft, self.catalog_names)
        for name in selected_steps:
            if name not in draft.finished_steps:
                with scratch_scope(self.store.spark):
                    steps[name](draft)
                draft.finish_step(name)
        return draft

    def _stored(self, draft: Draft, table: Table) -> DataFrame:
        """Read a warehouse table as it was before this load."""
        previous_snapshot = self.store.snapshot(draft.version - 1)
        if self.initial is not None and table not in previous_snapshot:
            return self.initial.read(table)
        return previous_snapshot.read_or_empty(table)

    def _stage(self, draft: Draft) -> None:
        check_types(self.sources, staging.SOURCE_TABLES)
        staged = staging.with_reject_reasons(staging.staged_rows(self.sources))
        draft.replace(STAGING, staged, Quarantine(STAGING_REJECTS, staging.IS_REJECTED))

    def _merge_dimensions(self, draft: Draft) -> None:
        facts = self._stored(draft, F_ORDER)
        # A rejected order may still contain a complete craftsman, product or customer record.
        staged = draft.read(STAGING).union(
            draft.read(STAGING_REJECTS).drop("null_columns")
        )

        def upsert_dimension(dimension: Dimension) -> None:
            stored = self._stored(draft, dimension.table)
            # Orphaned facts reference ids missing from the dimension. New dimension rows must not reuse those ids.
            max_id = max_id_subquery(dimension.id, stored, facts)
            load_dimension(draft, staged, stored, dimension, self.batch_time, max_id)

        run_together(
            draft.spark,
            [partial(upsert_dimension, dimension) for dimension in DIMENSIONS],
        )

    def _merge_facts(self, draft: Draft) -> None:
        stored = self._stored(draft, F_ORDER)
        incoming = build_facts(
            draft.read(STAGING), build_surrogate_key_lookups(draft), all_stored=True
        )
        merged = merge_facts(
            stored, incoming, self.batch_time, max_id_subquery("order_id", stored)
        )
        write_merged_facts(draft, merged, into_own_facts=True)


def build_catalog_load(
    spark: SparkSession, names: Mapping[str, str], store: Store, batch_time: datetime
) -> WarehouseLoad:
    """Create a load that reads source and warehouse tables by their catalog names and publishes under the same names.

    Fails before anything is written if a table is missing or its column types don't match the schema.
    """
    tables = CatalogTables(spark, names=names)
    check_types(tables, (*staging.SOURCE_TABLES, *WAREHOUSE_TABLES))
    catalog_names = {table.name: tables.full_name(table) for table in WAREHOUSE_TABLES}
    return WarehouseLoad(
        tables, store, batch_time, initial=tables, catalog_names=catalog_names
    )


def summarize_load(warehouse: Snapshot) -> DataFrame:
    """Return the total, inserted, updated and kept row counts per table for the load that published this snapshot."""
    action_counts = [
        f"count_if(action = '{action}') AS {action}_rows"
        for action in ("inserted", "updated", "kept")
    ]
    merge_results = {
        dimension.table.name: warehouse.read(dimension.merged_table)
        for dimension in DIMENSIONS
    }
    merge_results[F_ORDER.name] = read_latest_merge(warehouse)
    summaries = {
        name: df.selectExpr("count(*) AS row_count", *action_counts)
        for name, df in merge_results.items()
    }
    return union_labelled("table_name", summaries)
