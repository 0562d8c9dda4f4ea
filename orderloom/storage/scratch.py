"""Intermediate results, stored as Parquet in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.storage import files

# Names and descriptions repeat at distances too long for Snappy, the default codec, to compress.
PARQUET_OPTIONS = {"compression": "zstd"}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_get_shared_root(spark).rstrip('/')}/orderloom/{prefix}-{files.generate_unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's `materialize` output on exit. DataFrames that depend on it must be written before then."""
    scope_path = new_shared_path(spark, "scratch")
    token = _current_scope.set(scope_path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, scope_path)
        fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the innermost active `scratch_scope`, or in the shared directory if there is none."""
    scope_path = _current_scope.get()
    return (
        f"{scope_path}/{files.generate_unique_name()}"
        if scope_path
        else new_shared_path(spark, "scratch")
    )


def materialize(
    df: DataFrame, path: str | None = None, **parquet_options: str
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to truncate its lineage and get accurate size statistics."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.options(**PARQUET_OPTIONS | parquet_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
