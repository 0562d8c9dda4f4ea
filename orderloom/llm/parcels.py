"""Columnar serialization of rows of small integers into one compressed binary value, called a parcel.

Shuffling each n-gram as a separate row costs ten times its payload size. In a parcel it costs a few bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderloom.llm.cluster import Batches, map_batches, run_boundaries

PARCEL_SCHEMA = "shard long, parcel binary"
# Maximum number of parcels per table. Beyond this, parcels are too small to be worth packing.
FAN_OUT = 512
_ROWS_PER_RELAY = 500_000

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize and compress integer columns with frame-of-reference encoding.

    Each column is offset by its minimum and split into byte planes, which compress far better than interleaved bytes.
    """
    table = np.array(columns, dtype="<i8")
    minimums = table.min(axis=1)
    table -= minimums[:, None]
    byte_widths = [
        (int(max_value).bit_length() + 7) // 8 for max_value in table.max(axis=1)
    ]
    stream = _COMPRESSOR.compressobj()
    parts = [np.array([*table.shape, *minimums, *byte_widths], dtype="<i8").tobytes()]
    for column, width in zip(table.view(np.uint8), byte_widths):
        for byte in range(width):
            parts += stream.compress(column[byte::8].tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def unpack_columns(parcel: bytes) -> np.ndarray:
    """Deserialize a parcel into an array of shape (columns, rows)."""
    num_columns, num_rows = np.frombuffer(parcel, dtype="<i8", count=2)
    minimums, byte_widths = np.frombuffer(
        parcel, dtype="<i8", count=2 * num_columns, offset=16
    ).reshape(2, -1)
    payload = _DECOMPRESSOR.decompressobj().decompress(parcel[16 + 16 * num_columns :])
    byte_planes = iter(np.frombuffer(payload, dtype=np.uint8).reshape(-1, num_rows))
    table = np.zeros((num_columns, num_rows), dtype="<i8")
    for column, width in zip(table.view(np.uint8), byte_widths):
        for byte in range(width):
            column[byte::8] = next(byte_planes)
    return np.add(table, minimums[:, None], out=table)


def sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Combine non-negative columns into one integer key per row, preserving lexicographic order."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def sum_by_key(table: np.ndarray) -> np.ndarray:
    """Sum the last column, grouping by all other columns. The result is sorted by key."""
    keys = sort_keys(*table[:-1])
    order = np.argsort(keys)
    group_starts = run_boundaries(keys[order])[:-1]
    return np.vstack(
        [
            table[:-1].take(order[group_starts], axis=1),
            np.add.reduceat(table[-1][order], group_starts),
        ]
    )


def sum_chunks_by_key(chunks: Iterable[np.ndarray], columns: int) -> np.ndarray:
    """Apply `sum_by_key` incrementally, keeping only one chunk and the running totals in memory."""
    return reduce(
        lambda acc, chunk: sum_by_key(np.hstack([acc, chunk])),
        chunks,
        np.empty((columns, 0), np.int64),
    )


def coalesce_chunks(
    tables: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate small tables into chunks of at least `target_rows` rows. The last chunk may be smaller."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += table.shape[1]
        if num_rows >= target_rows:
            chunk, buffer, num_rows = np.hstack(buffer), [], 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def _pack_by_shard(table: np.ndarray) -> pa.RecordBatch:
    """Pack rows into one parcel per shard. Rows must be sorted by the shard ID in the first column."""
    bounds = run_boundaries(table[0])
    parcels = [pack_columns(table[1:, start:end]) for start, end in pairwise(bounds)]
    return pa.record_batch(
        {"shard": table[0, bounds[:-1]], "parcel": pa.array(parcels, pa.binary())}
    )


def unpack_by_shard(
    batches: Batches, target_rows: int
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard ID with its unpacked rows in chunks of bounded size.

    The input must be sorted by shard. Null parcels contribute no rows.
    """
    keyed_parcels = (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), batch["parcel"])
    )
    for shard, parcels in groupby(keyed_parcels, itemgetter(0)):
        yield shard, coalesce_chunks(
            (
                unpack_columns(parcel.as_py())
                for _, parcel in parcels
                if parcel.is_valid
            ),
            target_rows,
        )


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to shards. With more than `FAN_OUT` shards, rows are first shuffled to intermediate shard groups."""

    fan_out: int
    relays: int

    @classmethod
    def to(cls, num_shards: int) -> ShardRouter:
        return cls(
            FAN_OUT,
            next(relays for relays in count() if FAN_OUT ** (relays + 1) >= num_shards),
        )

    def send(self, table: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Pack rows into parcels keyed by their next destination, either a shard or a shard group.

        Rows must be sorted by the shard ID in the first column. A group ID keeps the sign of its shard IDs.
        """
        if hop == self.relays:
            return _pack_by_shard(table)
        group_ids = (
            table[0] % (2**31 - 1) * 48_271 % (2**31 - 1) % self.fan_out ** (hop + 1)
        )
        group_ids = np.where(table[0] < 0, -1 - group_ids, group_ids)
        return _pack_by_shard(
            np.vstack([group_ids, table]).take(
                np.argsort(group_ids, kind="stable"), axis=1
            )
        )

    def arrived(self, parcels_df: DataFrame) -> DataFrame:
        """Run the intermediate shuffles and return the same rows in parcels keyed by their final shard."""
        for hop in range(1, self.relays + 1):
            shuffled_df = parcels_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            parcels_df = map_batches(
                shuffled_df, partial(self._pass_on, hop), PARCEL_SCHEMA
            )
        return parcels_df

    def _pass_on(self, hop: int, batches: Batches) -> Batches:
        for _, chunks in unpack_by_shard(batches, _ROWS_PER_RELAY):
            for table in chunks:
                yield self.send(
                    table.take(np.argsort(table[0], kind="stable"), axis=1), hop
                )
