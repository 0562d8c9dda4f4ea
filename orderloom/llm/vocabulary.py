"""Encode texts as word ids, using a vocabulary that stays a distributed DataFrame at any size.

A-Z are lower-cased, words are split on ASCII whitespace, and one end token is appended to each text.
Ids start at 1 in descending order of frequency; 0 marks out-of-vocabulary words. Words are identified
by a 63-bit hash, so a billion distinct words have a 5% chance of containing a collision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.cluster import (
    Batches,
    limit_batch_bytes,
    map_batches,
    settle,
    materialize_with_cleanup,
    split_words,
)
from orderloom.llm.parcels import (
    PARCEL_SCHEMA,
    ShardRouter,
    unpack_by_shard,
    coalesce_chunks,
    sum_chunks_by_key,
    pack_columns,
    unpack_columns,
)
from orderloom.operators.numbering import add_global_row_number
from orderloom.session import get_shuffle_partitions
from orderloom.storage.scratch import new_scratch_path

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""
_BLOCK_TEXT_BYTES = 4 * 2**20
_WORDS_PER_CHUNK = 500_000


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded training counts for every word id.

    k distinct counts sum to at least k(k+1)/2 tokens, so N tokens produce at most sqrt(2N) runs.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Frequencies:
        runs = sorted(vocabulary.groupBy("uses").count().collect(), reverse=True)
        counts, run_lengths = np.array([(0, 1), *runs], dtype=np.int64).T
        return cls(
            np.cumsum(run_lengths) - run_lengths,
            counts,
            int(counts @ run_lengths),
            int(run_lengths.sum()) - 1,
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing, which also covers the out-of-vocabulary id."""
        return (self.count(ids) + 1) / (self.tokens + self.words + 1)


@dataclass(frozen=True)
class EncodedCorpus:
    """`blocks` holds a few megabytes of documents per row; `vocabulary` has `word_hash`, `uses` and `id`."""

    blocks: DataFrame
    vocabulary: DataFrame


class Block(NamedTuple):
    """The documents in one row of `EncodedCorpus.blocks`. `rows` holds a globally unique row id for each."""

    rows: np.ndarray
    doc_ids: pa.Array
    learnt: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def trigrams(self) -> np.ndarray:
        """Return the trigram ending at each token, left-padding each text with end tokens."""
        starts = np.cumsum(self.lengths) - self.lengths
        end_id = self.ids[-1]
        prev_ids = np.roll(self.ids, 1)
        prev2_ids = np.roll(prev_ids, 1)
        prev2_ids[starts] = end_id
        return np.array([prev2_ids, prev_ids, self.ids])


def encode_corpus(
    docs: DataFrame, train_filter: Column, vocabulary: DataFrame | None = None
) -> EncodedCorpus:
    """Encode every row's `text`, treating null as empty.

    If no `vocabulary` is given, build one from the rows matching `train_filter`. Only each block's
    distinct words are shuffled and joined, so frequent words do not cause skew.
    """
    spark = docs.sparkSession
    vocabulary_path = new_scratch_path(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train_filter, F.lit(False)).alias("learnt"),
        F.expr("coalesce(string(text), '') AS text"),
    )

    def encode_blocks() -> DataFrame:
        nonlocal vocabulary
        schema = "doc_ids array<long>, learnt array<boolean>, lengths array<long>, tokens binary, words binary"
        blocks = settle(
            _with_row_offsets(
                map_batches(texts, _split_into_blocks, f"{schema}, earlier_rows long")
            )
        )
        if vocabulary is None:
            vocabulary = settle(_build_vocabulary(blocks), vocabulary_path)
        return blocks.drop("words").join(_ids_by_block(blocks, vocabulary), "first_row")

    return EncodedCorpus(materialize_with_cleanup(spark, encode_blocks), vocabulary)


def read_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            (word_indices,) = unpack_columns(batch["tokens"][row].as_py())
            ids = np.zeros(word_indices.max() + 1, dtype=np.int64)
            for parcel in batch["ids"][row].as_py():
                requested_indices, word_ids = unpack_columns(parcel)
                ids[requested_indices] = word_ids
            train_mask, lengths = (
                batch[name][row].values.to_numpy(zero_copy_only=False)
                for name in ("learnt", "lengths")
            )
            row_ids = batch["first_row"][row].as_py() + np.arange(len(lengths))
            yield Block(
                row_ids,
                batch["doc_ids"][row].values,
                train_mask,
                lengths,
                ids[word_indices],
            )


def _split_into_blocks(batches: Batches) -> Batches:
    row_offset = 0
    for batch in limit_batch_bytes(batches, "text", _BLOCK_TEXT_BYTES):
        words, word_indices, offsets = split_words(pc.ascii_lower(batch["text"]))
        word_bytes = [END.encode(), *words.cast(pa.binary()).to_pylist()]
        hashes = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), dtype=np.uint64) >> 1
        )
        word_indices = np.insert(word_indices + 1, offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        train_mask = np.repeat(batch["learnt"].to_numpy(zero_copy_only=False), lengths)
        word_counts = np.bincount(word_indices[train_mask], minlength=len(hashes))
        yield pa.record_batch(
            {
                "doc_ids": _single_row_list_array(batch["doc_id"]),
                "learnt": _single_row_list_array(batch["learnt"]),
                "lengths": _single_row_list_array(pa.array(lengths)),
                "tokens": [pack_columns([word_indices])],
                "words": [pack_columns([hashes.view(np.int64), word_counts])],
                "earlier_rows": [row_offset],
            }
        )
        row_offset += len(batch)


def _single_row_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _with_row_offsets(blocks: DataFrame) -> DataFrame:
    first_row = F.expr("shiftleft(bigint(spark_partition_id()), 33) + earlier_rows")
    return blocks.withColumn("first_row", first_row).drop("earlier_rows")


def _build_vocabulary(blocks: DataFrame) -> DataFrame:
    sharded = _shard_by_hash(blocks.select("words"), _uses)
    word_counts = map_batches(
        sharded.repartition("shard").sortWithinPartitions("shard"),
        _sum_word_counts,
        "word_hash long, uses long",
    )
    with_sort_key = settle(word_counts).selectExpr("*", "-uses AS rarity")
    return add_global_row_number(with_sort_key, ["rarity", "word_hash"], "id").drop(
        "rarity"
    )


def _ids_by_block(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join the blocks' words to the vocabulary. Shard 2k holds entries, and shard 2k + 1 their lookup requests."""
    entries = _shard_by_hash(vocabulary.select("word_hash", "id"), _vocabulary_entries)
    requests = _shard_by_hash(blocks.select("first_row", "words"), _lookup_requests)
    combined = entries.selectExpr("2 * shard AS shard", "parcel").union(
        requests.selectExpr("2 * shard + 1", "parcel")
    )
    colocated = combined.repartition(F.expr("shard DIV 2")).sortWithinPartitions(
        "shard"
    )
    router = ShardRouter.to(blocks.count())
    responses = router.arrived(
        map_batches(colocated, partial(_look_up_word_ids, router), PARCEL_SCHEMA)
    )
    return responses.groupBy(F.col("shard").alias("first_row")).agg(
        F.collect_list("parcel").alias("ids")
    )


def _shard_by_hash(
    df: DataFrame, to_chunks: Callable[[Batches], Iterator[np.ndarray]]
) -> DataFrame:
    """Hash-partition the output of `to_chunks` into packed parcels, with one shard per shuffle partition."""
    num_shards = get_shuffle_partitions(df.sparkSession)
    router = ShardRouter.to(num_shards)

    def shard_batches(batches: Batches) -> Batches:
        for chunk in to_chunks(batches):
            shard_ids = (chunk[0] % num_shards).astype(np.min_scalar_type(num_shards))
            yield router.send(
                np.vstack([shard_ids, chunk]).take(
                    np.argsort(shard_ids, kind="stable"), axis=1
                )
            )

    return router.arrived(map_batches(df, shard_batches, PARCEL_SCHEMA))


def _uses(batches: Batches) -> Iterator[np.ndarray]:
    chunks = (
        unpack_columns(words.as_py()) for batch in batches for words in batch["words"]
    )
    return (chunk.compress(chunk[1] > 0, axis=1) for chunk in chunks)


def _sum_word_counts(batches: Batches) -> Batches:
    for _, chunks in unpack_by_shard(batches, _WORDS_PER_CHUNK):
        yield pa.record_batch(
            list(sum_chunks_by_key(chunks, columns=2)), names=["word_hash", "uses"]
        )


def _vocabulary_entries(batches: Batches) -> Iterator[np.ndarray]:
    return coalesce_chunks(
        (
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ),
        _WORDS_PER_CHUNK,
    )


def _lookup_requests(batches: Batches) -> Iterator[np.ndarray]:
    for first_row, words in (row for batch in batches for row in zip(*batch.columns)):
        hashes, _ = unpack_columns(words.as_py())
        yield np.array(
            [hashes, np.full(len(hashes), first_row.as_py()), np.arange(len(hashes))]
        )


def _look_up_word_ids(route: ShardRouter, batches: Batches) -> Batches:
    # Hashes are non-negative, so this sentinel never matches and only gives the binary search a lower bound.
    entries = sentinel = np.array([[-1], [0]])
    for shard, chunks in unpack_by_shard(batches, _WORDS_PER_CHUNK):
        if shard % 2 == 0:
            entries = sum_chunks_by_key([sentinel, *chunks], columns=2)
            continue
        for hashes, first_rows, word_indices in chunks:
            candidate_hashes, ids = entries.take(
                np.searchsorted(entries[0], hashes, side="right") - 1, axis=1
            )
            yield route.send(
                np.array(
                    [
                        first_rows,
                        word_indices,
                        np.where(candidate_hashes == hashes, ids, 0),
                    ]
                )
            )
