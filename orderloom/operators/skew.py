"""Size estimation and hot key detection for skewed shuffles.

These helpers only affect the physical plan, never the results.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import comma_separated, stack_expr
from orderloom.session import get_shuffle_partitions
from orderloom.storage.scratch import materialize

# Maximum fraction of rows to sample. A smaller fraction is enough for very large tables.
PROBE_FRACTION = 0.01
SAMPLE_BYTES_PER_PARTITION = 2**17
# Spark treats a table without statistics, such as a database table, as unbounded in size.
MIN_SAMPLE_FRACTION = 0.0001
# Keys with fewer occurrences than this in the sample are treated as noise.
MIN_SAMPLE_HITS = 10
# A key is hot if its rows fill at least half an average partition.
HOT_KEYS_PER_PARTITION = 2
# Shards are hash-partitioned, so several land in the same partition. They must be small to balance the load.
SHARDS_PER_PARTITION = 32
# Target share of the broadcast threshold for frequent lookup rows. Lower ratios allow for wider-than-average rows.
BROADCAST_FILL_RATIOS = (0.85, 0.5, 0.25)
# Handling frequent keys separately costs an extra scan, so they must cover more than this share of the rows.
MIN_FREQUENT_KEY_SHARE = 0.2
# That share is unrealistic if the lookup exceeds this multiple of the broadcast threshold or its size is unknown.
MOST_BROADCASTS_PER_LOOKUP = 1000
_ID_BYTES = 8


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs according to Spark's plan statistics."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def broadcast_limit(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(frame: DataFrame) -> bool:
    """Return whether the DataFrame's input size or estimated output size is within the broadcast threshold."""
    limit = broadcast_limit(frame)
    return (
        input_bytes(frame) <= limit
        or frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit
    )


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame to avoid recomputing it on reuse. Small DataFrames stay lazy."""
    return frame if is_small(frame) else materialize(frame)


def key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({comma_separated(key)})"


def detect_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[dict[int, int]]:
    """Return one dict per key, mapping the `key_hash` of each hot value to the number of shards it needs.

    All keys share one sample. Values are counted on the executors and only the hot ones are collected:
    at most two per shuffle partition and key, regardless of data size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(
        PROBE_FRACTION,
        SAMPLE_BYTES_PER_PARTITION * num_partitions / max(input_bytes(df), 1),
    )
    sample = df.sample(max(fraction, MIN_SAMPLE_FRACTION), seed=1)
    hash_exprs = [(str(index), key_hash(key)) for index, key in enumerate(keys)]
    key_hashes = sample.selectExpr(stack_expr(hash_exprs, ["place", "value"]))
    key_counts = key_hashes.groupBy("place", "value").agg(F.expr("count(*) AS hits"))
    rows_per_partition = key_counts.selectExpr(
        f"sum(hits) / {len(keys) * num_partitions}"
    ).scalar()
    candidates = key_counts.filter(f"hits >= {MIN_SAMPLE_HITS}").withColumn(
        "partitions", F.col("hits") / rows_per_partition
    )

    shard_counts: list[dict[int, int]] = [{} for _ in keys]
    for row in candidates.filter(
        f"partitions * {HOT_KEYS_PER_PARTITION} >= 1"
    ).collect():
        shard_counts[row.place][row.value] = math.ceil(
            row.partitions * SHARDS_PER_PARTITION
        )
    return shard_counts


def iter_frequent_keys(
    df: DataFrame, key: Sequence[str], lookup: DataFrame
) -> Iterator[DataFrame]:
    """Yield progressively smaller sets of the most frequent keys, sized so their lookup rows should fit a broadcast.

    Stops once the keys cover too few rows. Only the histogram of key frequencies is collected.
    """
    lookup_bytes = input_bytes(lookup)
    limit = broadcast_limit(lookup)
    if lookup_bytes > MOST_BROADCASTS_PER_LOOKUP * limit:
        return
    key_counts = materialize(df.groupBy(*key).agg(F.expr("count(*) AS _uses")))
    histogram = sorted(key_counts.groupBy("_uses").count().collect(), reverse=True)
    row_bytes = max(lookup_bytes / max(lookup.count(), 1), _ID_BYTES * len(key))
    for fill_ratio in BROADCAST_FILL_RATIOS:
        top_bins = histogram[
            : bisect_right(
                list(accumulate(num_keys for _, num_keys in histogram)),
                fill_ratio * limit / row_bytes,
            )
        ]
        if sum(map(math.prod, top_bins)) <= MIN_FREQUENT_KEY_SHARE * sum(
            map(math.prod, histogram)
        ):
            return
        yield key_counts.filter(f"_uses >= {top_bins[-1]['_uses']}").select(*key)
