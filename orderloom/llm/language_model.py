"""Distributed training and scoring for a trigram language model.

The model uses interpolated absolute discounting (Ney, Essen and Kneser 1994) over add-one smoothed unigrams:

    P(w | u v) = discounted(u v w) + backoff(u v) * (discounted(v w) + backoff(v) * P(w))

The full model is never loaded on one machine. N-grams are sharded by their last context word v, each
shard is written as an `ngram_trie` file, and scoring shuffles the tokens to the shards. Hot contexts
are salted across several shards, and only their total counts and backoff weights are broadcast.
Scores are therefore independent of the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.cluster import Batches, map_batches, settle
from orderloom.llm.ngram_trie import (
    PROBABILITIES,
    SmoothedNgrams,
    Trie,
    quantize,
    apply_discounting,
)
from orderloom.llm.parcels import (
    PARCEL_SCHEMA,
    ShardRouter,
    unpack_by_shard,
    sum_chunks_by_key,
    sort_keys,
    sum_by_key,
)
from orderloom.llm.vocabulary import (
    EncodedCorpus,
    Frequencies,
    encode_corpus,
    read_blocks,
)
from orderloom.session import get_shuffle_partitions
from orderloom.storage import files

SHARD_TOKENS = 800_000
# A context is hot if its count exceeds the average tokens per shard divided by this value.
# That limits the number of hot contexts to this many per shard.
_HOT_KEYS_PER_SHARD = 8
_ROWS_PER_CHUNK = 300_000
# Log probabilities are summed as integer multiples of this unit, so scores don't depend on summation order.
_LOG_UNIT = 2**-20
# Partial scores are routed to result shards, which have negative ids and cover this many consecutive documents.
_DOCUMENTS_PER_RESULT_SHARD = 2**13


@dataclass(frozen=True)
class Discounts:
    """Amounts subtracted from each count, in (0, 1]. At 1, a singleton only adds to its context's backoff weight."""

    bigram: float = 0.9
    trigram: float = 0.9


@dataclass(frozen=True)
class ContextTable:
    """A small integer lookup table keyed by context (last word, previous word). A previous word of 0 means none."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, int, int]]) -> ContextTable:
        last, prev, values = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
        return cls(last << 31 | prev, values)

    def get(
        self, last: np.ndarray, prev: np.ndarray | int, otherwise: np.ndarray | int
    ) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(otherwise, last.shape)
        # Words in a hot context are frequent, so their ids are small enough to pack into one key.
        keys = np.where((last | prev) >> 31, -1, last << 31 | prev)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], otherwise)


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to shards. This is the only broadcast state: a few numbers per shard, plus `Frequencies`."""

    folder: str
    shards: int
    frequencies: Frequencies
    route: ShardRouter
    busy_pairs: ContextTable = ContextTable.of([])
    busy_spare: ContextTable = ContextTable.of([])

    @property
    def busy_above(self) -> int:
        return self.frequencies.tokens // (self.shards * _HOT_KEYS_PER_SHARD) + 1

    def uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07}.trie"

    def word_slices(self, last: np.ndarray) -> np.ndarray:
        return self._slices_by_id.take(last, mode="clip")

    def bigram_shard(self, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self._shard(last, word)

    def trigram_shard(
        self, last: np.ndarray, prev: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        return self._shard(
            last, prev + word % self._slices(self.busy_pairs.get(last, prev, 0))
        )

    @cached_property
    def _slices_by_id(self) -> np.ndarray:
        top_word_ids = np.arange(
            min(self.shards * _HOT_KEYS_PER_SHARD, self.frequencies.words) + 1
        )
        return np.append(self._slices(self.frequencies.count(top_word_ids)), 1)

    def _slices(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(-(-counts // self.busy_above), 1)

    def _shard(self, last: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (last * 1_000_003 + salt % self.word_slices(last)) % self.shards


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: DataFrame
    layout: ShardLayout


def train_language_model(
    corpus: EncodedCorpus,
    output_dir: str,
    discounts: Discounts = Discounts(),
    tokens_per_shard: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count the n-grams in the corpus's training documents and write one trie per shard to `output_dir`.

    Duplicate rows are each counted. With no training documents, every word is unknown and has probability 1.
    """
    spark = corpus.blocks.sparkSession
    fs, path = files.get_fs_and_path(spark, output_dir)
    fs.mkdirs(path)
    frequencies = Frequencies.of(corpus.vocabulary)
    num_shards = max(
        get_shuffle_partitions(spark), -(-frequencies.tokens // tokens_per_shard)
    )
    layout = ShardLayout(
        fs.makeQualified(path).toUri().toASCIIString(),
        num_shards,
        frequencies,
        ShardRouter.to(num_shards),
    )

    schema = "last long, before long, amount long"
    shared = spark.sparkContext.broadcast(layout)
    pair_counts = map_batches(
        corpus.blocks, partial(_count_hot_word_pairs, shared=shared), schema
    )
    pair_counts = (
        pair_counts.groupBy("last", "before")
        .agg(F.sum("amount").alias("uses"))
        .filter(f"uses > {layout.busy_above}")
    )
    layout = replace(layout, busy_pairs=ContextTable.of(pair_counts.collect()))

    shared = spark.sparkContext.broadcast(layout)
    ngram_counts = layout.route.arrived(
        map_batches(corpus.blocks, partial(_count_ngrams, shared=shared), PARCEL_SCHEMA)
    )
    # Add placeholder rows so that every shard gets a file, even if it receives no n-grams.
    ngram_counts = ngram_counts.union(
        spark.range(num_shards, numPartitions=1).selectExpr("id", "binary(NULL)")
    )
    sorted_counts = ngram_counts.repartition("shard").sortWithinPartitions("shard")
    successor_counts = settle(
        map_batches(
            sorted_counts,
            partial(_build_tries, shared=shared, discounts=discounts),
            schema,
        )
    )
    return LanguageModel(
        corpus.vocabulary,
        _with_hot_context_backoff(layout, successor_counts, discounts),
    )


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Score a corpus encoded with the model's vocabulary, returning one row per document.

    Columns: `doc_id`, `learnt` (used for training), `n_tokens` (including the end token), `n_known` (tokens
    seen in training), `unigram_score`, and `score` (the model's log10 probability of the whole text).
    Null or empty text is scored as just the end token. Null ids are preserved, identical texts get
    identical scores, and an empty corpus returns no rows.
    """
    router = ShardRouter.to(max(model.layout.shards, corpus.blocks.count()))
    shared = corpus.blocks.sparkSession.sparkContext.broadcast(
        replace(model.layout, route=router)
    )

    def run_lookups(
        requests: DataFrame, lookup_fn: Callable[..., Batches]
    ) -> DataFrame:
        # Any task can open any trie, so Spark is free to split a skewed shard across tasks.
        rebalanced = (
            router.arrived(requests)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        return settle(
            map_batches(rebalanced, partial(lookup_fn, shared=shared), PARCEL_SCHEMA)
        )

    trigram_results = run_lookups(
        map_batches(
            corpus.blocks, partial(_emit_trigram_lookups, shared=shared), PARCEL_SCHEMA
        ),
        _look_up_trigrams,
    )
    bigram_results = run_lookups(trigram_results.filter("shard >= 0"), _look_up_bigrams)
    partial_scores = (
        router.arrived(trigram_results.filter("shard < 0").union(bigram_results))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    scores = map_batches(partial_scores, _sum_scores, "row long, score double")
    schema = "row long, doc_id long, learnt boolean, n_tokens long, n_known long, unigram_score double"
    return (
        map_batches(
            corpus.blocks, partial(_extract_document_stats, shared=shared), schema
        )
        .join(scores, "row")
        .drop("row")
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Encode unseen (`doc_id`, `text`) rows and score them with `score_corpus`. Other columns are ignored."""
    return score_corpus(
        encode_corpus(docs, F.lit(False), model.vocabulary), model
    ).drop("learnt")


def _training_trigrams(batches: Batches) -> Iterator[np.ndarray]:
    return (
        block.trigrams().compress(np.repeat(block.learnt, block.lengths), axis=1)
        for block in read_blocks(batches)
    )


def _count_hot_word_pairs(batches: Batches, shared: Broadcast) -> Batches:
    layout = shared.value
    for prev, last, _ in _training_trigrams(batches):
        hot_indices = np.flatnonzero(
            (layout.word_slices(last) > 1) & (layout.word_slices(prev) > 1)
        )
        counts = sum_by_key(
            np.array([last[hot_indices], prev[hot_indices], np.ones_like(hot_indices)])
        )
        yield pa.record_batch(list(counts), names=["last", "before", "amount"])


def _count_ngrams(batches: Batches, shared: Broadcast) -> Batches:
    """Emit (last, prev, word, count) records by shard. Shards derive bigrams from trigrams, except for hot words."""
    layout = shared.value
    for prev, last, word in _training_trigrams(batches):
        shards = layout.trigram_shard(last, prev, word)
        yield layout.route.send(
            sum_by_key(np.array([shards, last, prev, word, np.ones_like(word)]))
        )
        is_hot = layout.word_slices(last) > 1
        last, word = last[is_hot], word[is_hot]
        shards = layout.bigram_shard(last, word)
        yield layout.route.send(
            sum_by_key(np.array([shards, last, 0 * word, word, np.ones_like(word)]))
        )


def _build_tries(batches: Batches, shared: Broadcast, discounts: Discounts) -> Batches:
    """Write each shard's trie and yield its distinct successor count for each hot context."""
    layout = shared.value

    def get_successor_counts(
        ngrams: SmoothedNgrams, prev: np.ndarray, is_hot: np.ndarray
    ) -> pa.RecordBatch:
        columns = {"last": ngrams.contexts[0], "before": prev, "amount": ngrams.variety}
        return pa.record_batch(
            {name: column[is_hot] for name, column in columns.items()}
        )

    for shard, chunks in unpack_by_shard(batches, SHARD_TOKENS):
        counts = sum_chunks_by_key(chunks, columns=4)
        last, prev, _, _ = counts
        bigram_counts = sum_by_key(
            counts[[0, 2, 3]].compress(
                (prev == 0) | (layout.word_slices(last) == 1), axis=1
            )
        )
        bigrams = apply_discounting(
            bigram_counts, discounts.bigram, layout.frequencies.count
        )
        trigram_counts = counts.compress(prev > 0, axis=1)
        trigrams = apply_discounting(
            trigram_counts,
            discounts.trigram,
            partial(layout.busy_pairs.get, otherwise=0),
        )
        Trie.of(bigrams, trigrams).save(layout.uri(shard))
        yield get_successor_counts(
            bigrams,
            0 * bigrams.contexts[0],
            layout.word_slices(bigrams.contexts[0]) > 1,
        )
        yield get_successor_counts(
            trigrams,
            trigrams.contexts[1],
            layout.busy_pairs.get(*trigrams.contexts, 0) > 0,
        )


def _with_hot_context_backoff(
    layout: ShardLayout, successor_counts: DataFrame, discounts: Discounts
) -> ShardLayout:
    rows = successor_counts.groupBy("last", "before").sum("amount").collect()
    last, prev, num_successors = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    totals = layout.busy_pairs.get(last, prev, layout.frequencies.count(last))
    backoff = quantize(
        np.where(prev > 0, discounts.trigram, discounts.bigram)
        * num_successors
        / totals
    )
    return replace(layout, busy_spare=ContextTable.of(list(zip(last, prev, backoff))))


def _extract_document_stats(batches: Batches, shared: Broadcast) -> Batches:
    frequencies = shared.value.frequencies
    for block in read_blocks(batches):
        starts = np.cumsum(block.lengths) - block.lengths
        yield pa.record_batch(
            {
                "row": block.rows,
                "doc_id": block.doc_ids,
                "learnt": block.learnt,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(block.ids > 0, starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(
                    np.log10(frequencies.probability(block.ids)), starts
                ),
            }
        )


def _emit_trigram_lookups(batches: Batches, shared: Broadcast) -> Batches:
    for block in read_blocks(batches):
        prev, last, word = block.trigrams()
        row_ids = np.repeat(block.rows, block.lengths)
        yield _route_to_shards(
            shared.value,
            shared.value.trigram_shard(last, prev, word),
            last,
            word,
            row_ids,
            prev,
        )


def _route_to_shards(
    layout: ShardLayout,
    shards: np.ndarray,
    last: np.ndarray,
    *other_columns: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(sort_keys(shards, last))
    return layout.route.send(
        np.array([column[order] for column in (shards, last, *other_columns)])
    )


def _look_up_trigrams(batches: Batches, shared: Broadcast) -> Batches:
    """Look up trigrams, score tokens whose bigram is in the same shard, and forward the rest with their results."""
    layout = shared.value
    for shard, chunks in unpack_by_shard(batches, _ROWS_PER_CHUNK):
        trie = Trie.open(layout.uri(shard))
        for last, word, row_ids, prev in chunks:
            discounted, backoff = trie.trigram(trie.roots(last), prev, word)
            backoff = np.where(
                prev > 0, layout.busy_spare.get(last, prev, backoff), backoff
            )
            tokens = np.array([last, word, row_ids, discounted, backoff])
            bigram_shards = layout.bigram_shard(last, word)
            yield _emit_partial_scores(
                tokens.compress(bigram_shards == shard, axis=1), trie, layout
            )
            yield _route_to_shards(
                layout,
                bigram_shards[bigram_shards != shard],
                *tokens.compress(bigram_shards != shard, axis=1),
            )


def _look_up_bigrams(batches: Batches, shared: Broadcast) -> Batches:
    for shard, chunks in unpack_by_shard(batches, _ROWS_PER_CHUNK):
        trie = Trie.open(shared.value.uri(shard))
        yield from (
            _emit_partial_scores(tokens, trie, shared.value) for tokens in chunks
        )


def _emit_partial_scores(
    tokens: np.ndarray, trie: Trie, layout: ShardLayout
) -> pa.RecordBatch:
    """Sum the tokens' negative log probabilities by document and route the sums to the result shards."""
    last, word, row_ids, trigram_discounted, trigram_backoff = tokens
    discounted, backoff = trie.bigram(trie.roots(last), word)
    backoff = layout.busy_spare.get(last, 0, backoff)
    bigram_prob = PROBABILITIES[discounted] + PROBABILITIES[
        backoff
    ] * layout.frequencies.probability(word)
    log_units = np.rint(
        -np.log10(
            PROBABILITIES[trigram_discounted]
            + PROBABILITIES[trigram_backoff] * bigram_prob
        )
        / _LOG_UNIT
    )
    row_ids, log_units = sum_by_key(np.array([row_ids, log_units.astype(np.int64)]))
    return layout.route.send(
        np.array([-1 - row_ids // _DOCUMENTS_PER_RESULT_SHARD, row_ids, log_units])
    )


def _sum_scores(batches: Batches) -> Batches:
    for _, chunks in unpack_by_shard(batches, _ROWS_PER_CHUNK):
        row_ids, log_units = sum_chunks_by_key(chunks, columns=2)
        yield pa.record_batch({"row": row_ids, "score": -log_units * _LOG_UNIT})
