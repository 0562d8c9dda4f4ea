"""Register published tables in the Spark catalog, so tools can query them without knowing the store's layout.

Each table is exposed as a permanent view with its column comments. The view definition lists the folders of
one version and merges its patches on read, so readers see a consistent snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from orderloom.functions.rows import all_of, comma_separated
from orderloom.schemas import AUDIT
from orderloom.storage import files

# An external table replaced by a view is renamed with this suffix and kept in the catalog.
TAKEN_OVER = "_taken_over"


class NameInUseError(ValueError):
    """Raised when a name belongs to a managed table, whose files a rename or drop would move or delete."""


def check_names(spark: SparkSession, names: Iterable[str]) -> None:
    if managed_tables := [
        name for name in names if _get_table_type(spark, name) == "MANAGED"
    ]:
        raise NameInUseError(
            f"Managed tables cannot be replaced by views: {comma_separated(managed_tables)}."
        )


def create_or_replace_view(
    spark: SparkSession, name: str, root: str, entry: dict
) -> None:
    """Create or replace the view `name` for a snapshot's table entry, creating its namespace if needed."""
    namespace = name.rpartition(".")[0]
    if namespace and not spark.catalog.databaseExists(namespace):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}{TAKEN_OVER}")
    fs, hadoop_path = files.get_fs_and_path(spark, root)
    schema = StructType(
        [
            column
            for column in StructType.fromJson(entry["schema"])
            if AUDIT not in column.metadata
        ]
    )
    query = _build_view_query(fs.makeQualified(hadoop_path).toString(), schema, entry)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({comma_separated(map(_build_column_ddl, schema))}) AS {query}"
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return MANAGED, EXTERNAL or VIEW from catalog metadata only, since an old view's files may no longer exist."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return details.get("Type")


def _build_column_ddl(column: StructField) -> str:
    comment = (
        column.metadata.get("comment", "").replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"{column.name} COMMENT '{comment}'" if comment else column.name


def _build_view_query(root: str, schema: StructType, entry: dict) -> str:
    def build_scan(folders: Sequence[str]) -> str:
        return f"parquet.`{root}/{{{','.join(folders)}}}`"

    columns = comma_separated(schema.names)
    null_exprs = comma_separated(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    )
    base_relation = (
        build_scan(entry["folders"])
        if entry["folders"]
        else f"(SELECT {null_exprs} WHERE false)"
    )
    if not entry["patches"]:
        return f"SELECT {columns} FROM {base_relation}"
    join_condition = all_of(
        f"stored.{column} <=> patches.{column}" for column in entry["key"]
    )
    latest_patch_expr = (
        f"max(_patch) OVER (PARTITION BY {comma_separated(entry['key'])})"
    )
    return f"""
        WITH patches AS (SELECT * FROM {build_scan(entry["patches"])})
        SELECT {columns} FROM {base_relation} AS stored LEFT ANTI JOIN patches ON {join_condition}
        UNION ALL
        SELECT {columns} FROM (SELECT *, {latest_patch_expr} AS _newest FROM patches) WHERE _patch = _newest AND NOT _removed"""
