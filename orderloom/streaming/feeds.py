"""Streaming file sources and deduplication across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from orderloom.functions.rows import row_digest
from orderloom.operators.joins import (
    Lookup,
    sparse_join,
    build_duplicates_lookup,
    bitmap_filter,
    split_by_bitmap,
)
from orderloom.operators.skew import is_small, key_hash, materialize_if_large
from orderloom.schemas import DATE, declare_table, nullable_field, required_field
from orderloom.storage.scratch import materialize
from orderloom.storage.store import Draft, get_partition_months

_ORDER_DATE_COLUMN = "order_created_date"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a directory, at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_across_batches(
    draft: Draft, state_name: str, batch_df: DataFrame
) -> DataFrame:
    """Return the distinct rows of a micro-batch not seen in any earlier batch with the same `state_name`.

    Rows are tracked by SHA-256 digest, published with the batch's other changes. Duplicates share an
    order date, so only the digests in the batch's month partitions are read. Unlike a streaming
    `dropDuplicates`, a batch `distinct` collapses heavily duplicated rows before the shuffle.
    """
    seen_table = declare_table(
        f"{state_name}_seen", required_field("_digest", BinaryType())
    )
    months = None
    if _ORDER_DATE_COLUMN in batch_df.columns:
        seen_table = declare_table(
            seen_table.name,
            *seen_table.schema,
            nullable_field(_ORDER_DATE_COLUMN, DATE),
            month_from=_ORDER_DATE_COLUMN,
        )
        months = get_partition_months(seen_table, batch_df)
    distinct_df = materialize_if_large(
        _deduplicate_batch(batch_df).selectExpr(
            "*", f"{row_digest(batch_df.columns)} AS _digest"
        )
    )
    seen_df = bitmap_filter(
        draft.read_or_empty(seen_table, months=months), Lookup(distinct_df, ["_digest"])
    )
    new_df = materialize(
        sparse_join(
            distinct_df,
            materialize_if_large(seen_df.select("_digest")),
            ["_digest"],
            "left_anti",
        )
    )
    draft.append(seen_table, new_df)
    return new_df.select(*batch_df.columns)


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Drop duplicate rows. In a large batch, only rows with a repeated hash are shuffled and compared."""
    if is_small(batch_df):
        return batch_df.distinct()
    hashed_df = batch_df.selectExpr("*", f"{key_hash(batch_df.columns)} AS _hash")
    possible_duplicates_df, unique_df = split_by_bitmap(
        hashed_df, build_duplicates_lookup(hashed_df, "_hash")
    )
    return unique_df.union(possible_duplicates_df.distinct()).drop("_hash")
