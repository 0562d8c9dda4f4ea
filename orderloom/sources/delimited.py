"""Lossless CSV import and export.

The dialect is RFC 4180 in UTF-8 with a header. An empty field is null and "" is an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructField

from orderloom.functions.rows import names_where
from orderloom.schemas import TEXT, Table, declare_table, nullable_field, required_field
from orderloom.storage import files
from orderloom.storage.store import Quarantine, Snapshot, Store

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_malformed"


def write_delimited(df: DataFrame, folder: str) -> None:
    df.write.options(**_CSV_OPTIONS, lineSep="\n", dateFormat="yyyy-MM-dd").csv(folder)


def read_delimited(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read CSV records as typed columns, with raw strings in `raw_<column>` and failed checks in `misfits`.

    Reading fails if a file's header doesn't match the declared columns in order. Values may contain
    line breaks, so files are not splittable: deliver large tables as multiple files.
    """
    raw_table = declare_table(
        table.name,
        *(
            nullable_field(name, TEXT)
            for name in [*table.columns, _CORRUPT_RECORD_COLUMN]
        ),
    )
    reader = spark.read.schema(raw_table.schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # The default nullValue would also read "" as null, so use a sentinel that appears in no file.
        nullValue=files.generate_unique_name(),
    )
    error_conditions = {"field_count": f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL"} | {
        field.name: f"{field.name} IS NOT NULL AND {_strict_cast_expr(field)} IS NULL"
        for field in table.schema
        if field.dataType != TEXT
    }
    return reader.csv(folder).selectExpr(
        *(f"{_strict_cast_expr(field)} AS {field.name}" for field in table.schema),
        *(f"{name} AS raw_{name}" for name in table.columns),
        f"{_CORRUPT_RECORD_COLUMN} AS raw_record",
        f"{names_where(error_conditions)} AS misfits",
    )


def declare_quarantine_table(table: Table) -> Table:
    return declare_table(
        f"{table.name}_quarantine",
        *(nullable_field(f"raw_{name}", TEXT) for name in table.columns),
        nullable_field(
            "raw_record",
            TEXT,
            "The record's text, where it has too few or too many fields",
        ),
        required_field(
            "misfits",
            TEXT,
            "Columns whose value doesn't fit its type, joined by commas",
        ),
    )


def ingest_files(folder: str, table: Table, store: Store) -> Snapshot:
    """Publish valid CSV records as a typed table and quarantine invalid records in full."""
    draft = store.draft()
    draft.replace(
        table,
        read_delimited(store.spark, folder, table),
        Quarantine(declare_quarantine_table(table), "misfits <> ''"),
    )
    return draft.publish()


def _strict_cast_expr(field: StructField) -> str:
    """Build a SQL cast that returns null for invalid or inexact values.

    A plain cast would accept `2024` as a date and round 1.005 to whole cents.
    """
    cast_expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, DateType):
        return (
            f"CASE WHEN CAST({cast_expr} AS string) = {field.name} THEN {cast_expr} END"
        )
    if isinstance(field.dataType, DecimalType):
        return f"CASE WHEN {cast_expr} = try_cast({field.name} AS decimal(38, 18)) THEN {cast_expr} END"
    return cast_expr
