"""Cluster execution helpers for materializing DataFrames in shared storage and running Python code on executors."""

from __future__ import annotations

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.session import temporary_settings
from orderloom.storage import files
from orderloom.storage.scratch import (
    materialize,
    new_shared_path,
    new_scratch_path,
    scratch_scope,
)

Batches = Iterable[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# glibc malloc settings keyed by mallopt parameter number: M_MMAP_MAX, and M_TRIM_THRESHOLD in bytes.
_MALLOPT_SETTINGS = {-4: 0, -1: 256 * 2**20}


def settle(df: DataFrame, path: str | None = None, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to shared storage, read it back, and clean up its upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path, **parquet_options)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` with `settle`, then delete the intermediate tables it materialized."""
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        return settle(build_fn(), output_path)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `function` with `mapInArrow`, shipping this library so executors don't need it installed."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(partial(_run_with_memory_reuse, function), schema)


def limit_batch_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `max_bytes` bytes per batch, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_boundaries((np.cumsum(lengths) - lengths) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into a single array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the vocabulary, the vocabulary index of each word occurrence, and each text's start
    offset into those indices, followed by the total word count.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_index = pc.index(vocab, "").as_py()
    if empty_index >= 0:
        offsets -= np.searchsorted(np.flatnonzero(indices == empty_index), offsets)
        indices = indices[indices != empty_index]
        indices -= indices > empty_index
        vocab = pa.concat_arrays([vocab[:empty_index], vocab[empty_index + 1 :]])
    return vocab, indices, offsets


def _run_with_memory_reuse(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run `function`, first configuring the glibc allocator (if present) to reuse memory across batches.

    By default every large array gets a new mmap, and the resulting page faults can cost more than processing it.
    """
    if platform.libc_ver()[0] == "glibc":
        for setting, value in _MALLOPT_SETTINGS.items():
            ctypes.CDLL(None).mallopt(setting, value)
        pa.set_memory_pool(pa.system_memory_pool())
    return function(batches)


@cache
def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive that Spark already distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    fs, zip_path = files.get_fs_and_path(
        spark, f"{new_shared_path(spark, 'library')}.zip"
    )
    stream = fs.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
