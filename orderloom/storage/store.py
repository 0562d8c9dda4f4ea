"""Atomic publishing of multiple Parquet tables.

Plain Parquet has neither MERGE nor transactions. A job therefore writes only new folders and then
commits a small manifest that lists the folders of each table::

    <root>/_versions/00000002.json
    <root>/<table>/<folder>/period=2024-03/part-....parquet

Readers use the latest manifest, so they see all of a run's changes or none, and earlier versions stay
readable. An update writes only the changed rows, as a patch that is merged on read. A table partitioned
by month is read, overwritten and compacted per partition. Its data files contain all of its columns.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.dates import UNDATED, period_of
from orderloom.functions.rows import any_of, exprs, comma_separated
from orderloom.operators.joins import Lookup, join
from orderloom.schemas import TEXT, Table
from orderloom.session import create_empty_df
from orderloom.storage import catalog, files
from orderloom.storage.scratch import PARQUET_OPTIONS, new_shared_path

log = logging.getLogger(__name__)

RowFilter = Callable[[DataFrame], DataFrame]
# Month partitions as returned by `get_partition_months`; None selects all partitions.
Months = Collection[str] | None

# Reads slow down as patches accumulate, so a partition is compacted once it has more than this many.
MAX_PATCHES = 8
# The property that maps tables to the catalog names under which each version is registered.
CATALOG_NAMES = "catalog_names"
# Placeholder partition value for tables that aren't partitioned by month.
_UNPARTITIONED_KEY = "all"


class ConcurrentPublishError(RuntimeError):
    """Another run published first; this run's work is based on an outdated version."""


class MissingTableError(LookupError):
    """The requested table doesn't exist in this version."""


class Quarantine(NamedTuple):
    """Routes rows that match the condition to a quarantine table instead of the write's target table.

    Both tables are written in one pass, into the subfolders `quarantined=false` and `quarantined=true`.
    """

    table: Table
    condition: str


@dataclass
class Snapshot:
    """A store's tables as of one version. Version 0 is an empty store."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def describe(self, name: str) -> Table:
        """Look up a stored table's definition by name, including its column comments."""
        entry = self._entry(name)
        layout = entry.get("month_from"), tuple(entry.get("sort_by", ()))
        return Table(
            name, StructType.fromJson(entry["schema"]), tuple(entry["key"]), *layout
        )

    def stored_schema(self, table: Table) -> StructType:
        return self.describe(table.name).schema

    def read(
        self, table: Table, only: RowFilter | None = None, months: Months = None
    ) -> DataFrame:
        """Read a table, optionally pruned to `months` and filtered by `only`.

        The filter is applied before patches are merged, which keeps the merge cheap.
        It must therefore depend only on columns that updates never change.
        """
        entry = self._entry(table.name)
        only = only or (lambda df: df)
        base_folders, patch_folders = (
            _get_folders_for_months(entry, kind, months)
            for kind in ("folders", "patches")
        )
        base_df = only(self._scan(table.schema, base_folders))
        if not patch_folders:
            return base_df
        patch_schema = (
            StructType([*table.schema])
            .add("_patch", "integer")
            .add("_removed", "boolean")
        )
        patches_df = only(self._scan(patch_schema, patch_folders))
        nullable_keys = [
            column for column in table.key if table.schema[column].nullable
        ]
        unchanged_df = join(
            base_df,
            Lookup(
                patches_df.select(*table.key), table.key, "left_anti", nullable_keys
            ),
        )
        if len(patch_folders) > (
            len(set(map(month_of_folder, patch_folders)))
            if entry.get("month_from")
            else 1
        ):
            latest_patch_expr = f"max(_patch) OVER (PARTITION BY {comma_separated(table.key)}) AS _newest"
            patches_df = patches_df.selectExpr("*", latest_patch_expr).filter(
                "_patch = _newest"
            )
        return (
            patches_df.filter("NOT _removed")
            .selectExpr(*table.columns)
            .unionByName(unchanged_df)
        )

    def read_or_empty(
        self, table: Table, only: RowFilter | None = None, months: Months = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing, as a job's output is before its first run."""
        return (
            self.read(table, only, months)
            if table in self
            else create_empty_df(self.spark, table.schema)
        )

    def read_with_replaced(self, table: Table) -> DataFrame:
        """Scan base and patch rows without merging. Includes superseded rows, but is enough to find the max id."""
        entry = self._entry(table.name)
        return self._scan(table.schema, entry["folders"]).union(
            self._scan(table.schema, entry["patches"])
        )

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise MissingTableError(
                f"Version {self.version} of {self.root} has no table {name}."
            )
        return self.tables[name]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


@dataclass
class Draft(Snapshot):
    """The uncommitted next version, visible only to the job writing it until `publish` is called.

    Partitioned writes rebalance rows by month, unless `gathered` indicates that they are already clustered.
    """

    run: str | None = None
    finished_steps: list[str] = field(default_factory=list)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        quarantine: Quarantine | None = None,
        months: Months = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite a table, or only the partitions in `months`, to which the rows must belong."""
        for target, folders in self._write(
            table, _conform_to_schema(df, table, quarantine), quarantine, gathered
        ).items():
            previous_entry, entry = self.tables.get(
                target.name, {}
            ), _create_manifest_entry(target, folders)
            for kind in ("folders", "patches"):
                replaced_folders = set(
                    _get_folders_for_months(previous_entry, kind, months)
                )
                entry[kind] += [
                    folder
                    for folder in previous_entry.get(kind, [])
                    if folder not in replaced_folders
                ]
            self.tables[target.name] = entry

    def append(
        self, table: Table, df: DataFrame, quarantine: Quarantine | None = None
    ) -> DataFrame:
        """Append rows to a table and return them as stored."""
        folders_by_table = self._write(
            table, _conform_to_schema(df, table, quarantine), quarantine
        )
        for target, folders in folders_by_table.items():
            self._extend(target, "folders", folders)
        return self._scan(table.schema, folders_by_table[table])

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        quarantine: Quarantine | None = None,
        removed: str = "false",
        gathered: bool = False,
    ) -> None:
        """Upsert rows by the table's key, and delete those that match the `removed` predicate.

        `df` must have at most one row per key. Rows marked for deletion only need their key values.
        """
        if table not in self:
            self.replace(
                table, df.filter(f"NOT ({removed})"), quarantine, gathered=gathered
            )
            return
        patch_number = self.properties["patches_written"] = (
            self.properties.get("patches_written", 0) + 1
        )
        metadata_exprs = (f"{patch_number} AS _patch", f"{removed} AS _removed")
        patch_df = _conform_to_schema(
            df, table, quarantine, metadata_exprs, unchecked=removed
        )
        for target, folders in self._write(
            table, patch_df, quarantine, gathered
        ).items():
            self._extend(target, "patches", folders)
            patch_counts = Counter(
                map(month_of_folder, self.tables[target.name]["patches"])
            )
            if months_to_compact := [
                month for month, count in patch_counts.items() if count > MAX_PATCHES
            ]:
                self.compact(target, months_to_compact)

    def compact(self, table: Table, months: Months = None) -> None:
        """Rewrite each of the given month partitions into a single folder without changing its rows."""
        self.replace(table, self.read(table, months=months), months=months)

    def drop(self, *tables: Table) -> None:
        """Drop tables from this version. Their files are retained for earlier versions."""
        for table in tables:
            self.tables.pop(table.name, None)

    def finish_step(self, step: str) -> None:
        """Checkpoint progress so that a restart of the same run resumes after this step."""
        self.finished_steps.append(step)
        folder = _get_progress_folder(self.root, self.version, self.run)
        self._save(
            f"{folder}/{len(self.finished_steps):08d}.json",
            finished_steps=self.finished_steps,
        )
        log.info("Run %s has finished its step %s.", self.run, step)

    def publish(self) -> Snapshot:
        self._save(f"{self.root}/_versions/{self.version:08d}.json")
        log.info("Published version %d of %s.", self.version, self.root)
        for table_name, view_name in self.properties.get(CATALOG_NAMES, {}).items():
            catalog.create_or_replace_view(
                self.spark, view_name, self.root, self._entry(table_name)
            )
        return Snapshot(
            self.spark,
            self.root,
            self.version,
            dict(self.tables),
            dict(self.properties),
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        quarantine: Quarantine | None,
        gathered: bool = False,
    ) -> dict[Table, list[str]]:
        """Write the output of `_conform_to_schema` to a new folder and return the leaf folders per target table."""
        folder = f"{table.name}/{files.generate_unique_name()}"
        partition_cols = ["quarantined"] if quarantine else []
        if table.month_from:
            partition_cols.append("period")
            period_expr = (
                f"if(quarantined, '{_UNPARTITIONED_KEY}', {_build_period_expr(table)})"
                if quarantine
                else _build_period_expr(table)
            )
            df = df.selectExpr("*", f"{period_expr} AS period")
            df = df if gathered else df.hint("rebalance", "period")
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.options(**PARQUET_OPTIONS).parquet(
            f"{self.root}/{folder}", partitionBy=partition_cols
        )
        paths = [folder]
        for partition_col in partition_cols:
            children = (
                (path, name)
                for path in paths
                for name in files.list_names(self.spark, f"{self.root}/{path}")
            )
            paths = [
                f"{path}/{name}"
                for path, name in children
                if name.startswith(f"{partition_col}=")
            ]
        quarantine_paths = [path for path in paths if "/quarantined=true" in path]
        return {table: [path for path in paths if path not in quarantine_paths]} | (
            {quarantine.table: quarantine_paths} if quarantine else {}
        )

    def _extend(self, table: Table, kind: str, folders: list[str]) -> None:
        entry = self.tables.get(table.name) or _create_manifest_entry(table, [])
        self.tables[table.name] = {**entry, kind: [*entry[kind], *folders]}

    def _save(self, path: str, **extra: Any) -> None:
        manifest_json = json.dumps(
            {"tables": self.tables, "properties": self.properties, **extra}
        )
        try:
            files.create_text_atomically(self.spark, path, manifest_json)
        except FileExistsError:
            raise ConcurrentPublishError(
                f"Another run has already written {path}."
            ) from None


class Store:
    """A folder of tables that are published atomically. The root defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_shared_path(spark, "store")).rstrip("/")

    def versions(self) -> list[int]:
        return self._numbered_files(f"{self.root}/_versions")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a published version, by default the latest."""
        if version is None:
            version = max(self.versions(), default=0)
        manifest = self._load(f"{self.root}/_versions", version) if version else {}
        return Snapshot(self.spark, self.root, version, **manifest)

    def draft(self, run: str | None = None) -> Draft:
        """Start the next version. A named run resumes after the steps that a previous attempt completed."""
        current = self.snapshot()
        version = current.version + 1
        manifest = {"tables": current.tables, "properties": current.properties}
        if run:
            folder = _get_progress_folder(self.root, version, run)
            if steps := self._numbered_files(folder):
                manifest = self._load(folder, max(steps))
        return Draft(self.spark, self.root, version, run=run, **manifest)

    def decide_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a property that must stay fixed across runs. The first run computes it and publishes it as JSON."""
        draft = self.draft()
        if name not in draft.properties:
            draft.properties[name] = compute_value()
            draft.publish()
        return draft.properties[name]

    def _numbered_files(self, folder: str) -> list[int]:
        names = files.list_names(self.spark, folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _load(self, folder: str, number: int) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/{number:08d}.json"))


def publish_table(name: str, df: DataFrame, output: str | None = None) -> DataFrame:
    """Publish a DataFrame as a table in the next version of a store, and read it back."""
    table = Table(name, df.schema.toNullable())
    draft = Store(df.sparkSession, output).draft()
    draft.replace(table, df)
    return draft.publish().read(table)


def get_partition_months(table: Table, df: DataFrame) -> list[str]:
    """Return the table's month partitions that `df` covers. Collecting is safe, as there is one row per month."""
    return sorted(
        month
        for (month,) in df.selectExpr(_build_period_expr(table)).distinct().collect()
    )


def month_of_folder(folder: str) -> str:
    return folder.partition("/period=")[2] or _UNPARTITIONED_KEY


def _get_folders_for_months(entry: dict, kind: str, months: Months) -> list[str]:
    """Return the folders for the given months. An unpartitioned table can't be pruned, so all are returned."""
    include_all = months is None or not entry.get("month_from")
    return [
        folder
        for folder in entry.get(kind, [])
        if include_all or month_of_folder(folder) in months
    ]


def _build_period_expr(table: Table) -> str:
    is_text = table.schema[table.month_from].dataType == TEXT
    return f"coalesce({table.month_from if is_text else period_of(table.month_from)}, '{UNDATED}')"


def _create_manifest_entry(table: Table, folders: list[str]) -> dict:
    layout = {
        "key": table.key,
        "month_from": table.month_from,
        "sort_by": table.sort_by,
    }
    return {
        "schema": table.schema.jsonValue(),
        **layout,
        "folders": folders,
        "patches": [],
    }


def _get_progress_folder(root: str, version: int, run: str | None) -> str:
    return f"{root}/_progress/{version:08d}-{run}"


def _conform_to_schema(
    df: DataFrame,
    table: Table,
    quarantine: Quarantine | None,
    marks: Sequence[str] = (),
    unchecked: str = "false",
) -> DataFrame:
    """Apply the table's columns, types and comments, then add the quarantine columns and the `marks` expressions.

    Parquet enforces no constraints, so a null in a required column has to fail the write itself.
    Quarantined rows and rows that match the `unchecked` predicate are exempt.
    """
    if quarantine:
        reason_cols = [
            name for name in quarantine.table.columns if name not in table.columns
        ]
        marks = (
            *reason_cols,
            *marks,
            f"coalesce({quarantine.condition}, false) AS quarantined",
        )
        unchecked = any_of([unchecked, quarantine.condition])
    columns = []
    for column in table.schema:
        value_expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
        if not column.nullable:
            error_expr = f"raise_error('{table.name}.{column.name} must not be null')"
            value_expr = f"coalesce({value_expr}, if({unchecked}, NULL, {error_expr}))"
        columns.append(
            F.expr(value_expr).alias(column.name, metadata=column.metadata)
            if column.metadata
            else F.expr(f"{value_expr} AS {column.name}")
        )
    return df.select(*columns, *exprs(*marks))
