"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector, which is randomly projected to a few dimensions.
Documents are range-sorted by the Hilbert key of that point, concatenated, and split at the sequence length.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs
from orderloom.llm.cluster import Batches, limit_batch_bytes, map_batches, settle
from orderloom.llm.documents import DOCUMENT_KEY, prepare_documents
from orderloom.llm.hilbert import hilbert_keys
from orderloom.llm.tokenizing import encoder_for
from orderloom.session import create_integer_df

ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 4 * 2**20
# The Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_GOLDEN_RATIO = np.uint32(2654435769)
# monotonically_increasing_id() stores the partition id above this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class CurveConfig:
    """Tokens are hashed into 2**`feature_bits` counts, then projected to `dimensions` coordinates of `bits` bits each."""

    feature_bits: int = 10
    dimensions: int = 5
    bits: int = 12
    seed: int = 1

    def keys(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each document. Consecutive `bounds` delimit a document's token ids."""
        projection = np.random.RandomState(self.seed).standard_normal(
            (2**self.feature_bits, self.dimensions)
        )
        points = np.zeros((len(bounds) - 1, self.dimensions))
        for row, (start, end) in enumerate(pairwise(bounds)):
            hashed = ids[start:end] * _GOLDEN_RATIO >> 32 - self.feature_bits
            # Taking square roots of the relative frequencies gives a unit vector and downweights frequent tokens.
            points[row] = (
                np.sqrt(np.bincount(hashed, minlength=len(projection)) / (end - start))
                @ projection
            )
        # The coordinates are standard normal, so this approximate CDF maps them almost uniformly onto (0, 1).
        uniform_points = (1 + np.tanh(0.85 * points)) / 2
        return hilbert_keys(
            np.minimum(uniform_points * 2**self.bits, 2**self.bits - 1), self.bits
        )


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path | str,
    end_id: int,
    sequence_length: int = 2048,
    curve: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment. Only the last sequence can be partial.

    A document is its token ids followed by `end_id`; `doc_tokens` includes both. A segment covers `length`
    tokens from `start`, stored in `ids` as little-endian 32-bit integers, and begins at `offset` in sequence
    `sequence_id`. A document longer than a sequence spans several sequences.

    Null or empty text is encoded as just the end id. Ties on `hilbert_key` are broken by `doc_id` (nulls last),
    which spreads a large group of duplicates across many tasks. Duplicate rows are each packed, other
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    # Only the vocabulary is broadcast, and it doesn't depend on the documents.
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(_tokenize, definition=definition, end_id=end_id, curve=curve)
    schema = "doc_id long, id_key long, text_key long, hilbert_key long, doc_tokens long, ids binary"
    tokenized = map_batches(
        prepare_documents(docs).select("doc_id", *DOCUMENT_KEY, "text"),
        tokenize,
        schema,
    )
    tokenized = settle(tokenized.withColumn("row_id", F.monotonically_increasing_id()))

    sequence_ids = f"sequence(before DIV {sequence_length}, (before + doc_tokens - 1) DIV {sequence_length})"
    segments = tokenized.join(_compute_token_offsets(tokenized), "row_id").selectExpr(
        "*", f"explode({sequence_ids}) AS sequence_id"
    )
    segments = segments.selectExpr(
        "*",
        f"greatest(sequence_id * {sequence_length} - before, 0) AS start",
        f"least((sequence_id + 1) * {sequence_length} - before, doc_tokens) AS stop",
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "stop - start AS length",
        f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * (stop - start))) AS ids",
        "doc_tokens",
        "sequence_id",
        f"(before + start) % {sequence_length} AS offset",
        "hilbert_key",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate segments into sequences with padded `ids` and per-segment `doc_ids` and `offsets`."""
    grouped = segments.groupBy("sequence_id").agg(
        *exprs(
            "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
            "sum(length) AS n_tokens",
        )
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    )
    padding = pad_id.to_bytes(ID_BYTES, "little").hex()
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {ID_BYTES * sequence_length}, X'{padding}') AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, curve: CurveConfig
) -> Batches:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in limit_batch_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        ids, bounds = encoder_for(definition.value).encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
        bounds = bounds + np.arange(len(bounds))
        buffers = [
            None,
            pa.py_buffer((ID_BYTES * bounds).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield (
            batch.drop_columns("text")
            .append_column("hilbert_key", pa.array(curve.keys(ids, bounds)))
            .append_column("doc_tokens", pa.array(np.diff(bounds)))
            .append_column(
                "ids", pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            )
        )


def _compute_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the global token offset (`before`) of each `row_id` in Hilbert order.

    Only a few numeric columns per document are sorted. Each range partition adds its running sum to the
    total of the preceding partitions, so only one total per partition is collected and broadcast.
    """
    ordered = tokenized.drop("ids").orderBy("hilbert_key", *DOCUMENT_KEY, "row_id")
    partitioned = settle(
        ordered.selectExpr(
            "row_id", "doc_tokens", "monotonically_increasing_id() AS position"
        )
    )
    partitioned = partitioned.withColumn(
        "stretch", F.shiftright("position", _POSITION_BITS)
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("stretch").sum("doc_tokens").collect())
    )
    partition_starts = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    offsets = F.broadcast(
        create_integer_df(
            tokenized.sparkSession, ["stretch", "earlier"], partition_starts
        )
    )
    local_offset = "sum(doc_tokens) OVER (PARTITION BY stretch ORDER BY position ROWS UNBOUNDED PRECEDING) - doc_tokens"
    return partitioned.join(offsets, "stretch").selectExpr(
        "row_id", f"earlier + {local_offset} AS before"
    )
