"""Read tables with their declared schemas from Parquet folders, catalogs or store snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.schemas import Table
from orderloom.session import run_together
from orderloom.storage import files
from orderloom.storage.store import MissingTableError, Store

CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when an input table doesn't have the declared columns and types."""


class Tables(Protocol):
    """A readable collection of tables, such as a Parquet folder, a catalog or a store snapshot."""

    spark: SparkSession

    def __contains__(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...

    def stored_schema(self, table: Table) -> StructType: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or directory per table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def __contains__(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def path(self, table: Table) -> str:
        return f"{self.folder.rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.read.parquet(self.path(table)).schema


@dataclass(frozen=True)
class CatalogTables:
    """Tables or views in a Spark catalog, such as a metastore or a database behind Spark's JDBC catalog.

    Tables are resolved by name in `namespace`, unless `names` maps them to a fully qualified name.
    """

    spark: SparkSession
    namespace: str = "default"
    names: Mapping[str, str] = field(default_factory=dict)

    def __contains__(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def full_name(self, table: Table) -> str:
        return self.names.get(table.name, f"{self.namespace}.{table.name}")

    def read(self, table: Table) -> DataFrame:
        return self._open(table).select(*table.columns).to(table.schema.toNullable())

    def stored_schema(self, table: Table) -> StructType:
        return self._open(table).schema

    def _open(self, table: Table) -> DataFrame:
        if table not in self:
            raise MissingTableError(
                f"The catalog has no table {self.full_name(table)} to read {table.name} from."
            )
        return self.spark.table(self.full_name(table))


@dataclass(frozen=True)
class ChainedTables:
    """A chain of locations that reads each table from the first location containing it."""

    spark: SparkSession
    places: Sequence[Tables]

    def __contains__(self, table: Table) -> bool:
        return any(table in location for location in self.places)

    def read(self, table: Table) -> DataFrame:
        return self._place_of(table).read(table)

    def stored_schema(self, table: Table) -> StructType:
        return self._place_of(table).stored_schema(table)

    def _place_of(self, table: Table) -> Tables:
        for location in self.places:
            if table in location:
                return location
        raise MissingTableError(
            f"None of the given locations has a table {table.name}."
        )


def open_tables(
    spark: SparkSession, location: str, names: Mapping[str, str] | None = None
) -> Tables:
    """Open the latest published snapshot in a folder, falling back to its plain Parquet tables.

    `catalog:<namespace>` opens a catalog instead, where `names` can map tables to fully qualified names.
    Separate multiple locations, such as the exports and the warehouse, with commas.
    """
    if "," in location:
        return ChainedTables(
            spark, [open_tables(spark, part, names) for part in location.split(",")]
        )
    if location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, location.removeprefix(CATALOG_PREFIX), names or {})
    snapshot = Store(spark, location).snapshot()
    return snapshot if snapshot.version else ParquetFolder(spark, location)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot."""
    reader = open_tables(spark, location)
    return [reader.read(table) for table in tables]


def find_type_mismatches(table: Table, stored_schema: StructType) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type. Extra columns are ignored."""
    stored_types = {
        column.name: column.dataType.simpleString() for column in stored_schema
    }
    return [
        f"{table.name}.{column.name} is {stored_types.get(column.name, 'missing')}, not {column.dataType.simpleString()}"
        for column in table.schema
        if stored_types.get(column.name) != column.dataType.simpleString()
    ]


def check_types(tables: Tables, declared_tables: Iterable[Table]) -> None:
    """Fail fast on schema mismatches. Reading with the declared schema would silently fill missing columns with null."""
    declared_tables = list(declared_tables)
    stored_schemas = run_together(
        tables.spark,
        [partial(tables.stored_schema, table) for table in declared_tables],
    )
    mismatches = [
        mismatch
        for table, schema in zip(declared_tables, stored_schemas)
        for mismatch in find_type_mismatches(table, schema)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
