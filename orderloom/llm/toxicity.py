"""Compression-based toxicity classifier: toxic text compresses better with a toxic dictionary than a non-toxic one.

Toxic documents consist mostly of ordinary words, so Zstandard's frequency-based trainer produces
nearly identical dictionaries for both classes. Instead, each dictionary is built from the terms that
are significantly more frequent in its class than in the other. Words and their prefixes are first
hashed to fixed-width codes, so only complete words or prefixes match, and a short insult saves as
many bytes as a long one.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs, comma_separated
from orderloom.llm.cluster import (
    Batches,
    limit_batch_bytes,
    map_batches,
    concat_ranges,
    settle,
    split_words,
)
from orderloom.llm.regression import fit_logistic_regression, probability
from orderloom.storage.scratch import scratch_scope

# Each word gets one code per prefix length (zero unless the word is longer than the prefix) and one for the full word.
STEM_LENGTHS = (3, 4, 5, 7)
_CODES_PER_WORD = len(STEM_LENGTHS) + 1
_PUNCTUATION = string.punctuation + "“”„‘’«»…–—¡¿"
# Zstandard stores a window uncompressed unless compression saves a few bytes. Zero padding guarantees that saving.
_PADDING_CODES = 4
# Differences in compressed size are clipped to this many bytes in either direction.
_MAX_GAIN = 64
_GAINS = np.arange(-_MAX_GAIN, _MAX_GAIN + 1)
_WINDOW_THRESHOLDS = range(1, 13)
# The flagrant threshold is based on 1.5 times this quantile of the maximum window gain per non-toxic document.
_NON_TOXIC_SHARE = 0.999
# Prior weights for `_calibration_features`. The intercept is negative because texts are rarely toxic.
_PRIOR = (-2.0, 0.0, 0.0, 0.0, 0.0)
_TEXT_BYTES_PER_BATCH = 2**19


@dataclass(frozen=True)
class TrainingConfig:
    # Maximum number of labelled documents to train on, sampled by a hash of their id.
    max_examples: int = 20_000
    window_words: int = 16
    # Maximum number of codes per dictionary, at eight bytes each.
    dictionary_codes: int = 8192
    # Minimum ratio between a code's frequency in one class and its frequency in the other.
    min_contrast: float = 8.0
    folds: int = 5


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Trained compression dictionaries and their calibration parameters.

    A window counts as evidence if its compressed sizes differ by at least `window_threshold` bytes;
    `weights` map that evidence to log-odds. Windows that gain at least `flagrant_threshold` bytes are
    also scored separately, so surrounding non-toxic text cannot dilute them.
    """

    dictionaries: CompressionDictionaries
    window_words: int
    window_threshold: int
    flagrant_threshold: int
    weights: Sequence[float]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Thresholds and weights are calibrated on out-of-fold gains. Near-duplicates share a fold and are
    deduplicated. Null ids and labels are ignored, and an id with conflicting labels is treated as
    toxic. With no training examples, the model classifies every text as non-toxic.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    )
    with scratch_scope(docs.sparkSession):
        schema = "text string, toxic boolean, likeness long"
        examples = map_batches(
            _select_texts(docs).join(sample, "doc_id").select("text", "toxic"),
            _add_minhash,
            schema,
        )
        examples = examples.groupBy("likeness", "toxic").agg(
            F.min("text").alias("text")
        )
        examples = settle(
            examples.selectExpr(
                "text", "toxic", f"pmod(likeness, {config.folds}) AS fold"
            )
        )
        *fold_dictionaries, dictionaries = _train_dictionaries(examples, config)
        compute_gains = partial(
            _compute_out_of_fold_gains,
            without_fold=fold_dictionaries,
            window_words=config.window_words,
        )
        out_of_fold = map_batches(
            examples, compute_gains, "toxic boolean, gains array<int>"
        ).toArrow()
    gains = (
        pc.list_flatten(out_of_fold["gains"]).to_numpy().reshape(-1, 2 * _MAX_GAIN + 1)
    )
    rows, counts = np.unique(
        np.column_stack([out_of_fold["toxic"].to_numpy(), gains]),
        axis=0,
        return_counts=True,
    )
    targets, histograms = rows[:, 0], rows[:, 1:]
    fits = {
        threshold: fit_logistic_regression(
            _calibration_features(histograms, threshold), targets, counts, _PRIOR
        )
        for threshold in _WINDOW_THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    max_gains = ((gains[~out_of_fold["toxic"].to_numpy()] > 0) * _GAINS).max(axis=1)
    flagrant_threshold = min(
        math.ceil(1.5 * np.quantile([0, *max_gains], _NON_TOXIC_SHARE))
        + best_threshold,
        _MAX_GAIN,
    )
    return ToxicityModel(
        dictionaries,
        config.window_words,
        best_threshold,
        flagrant_threshold,
        fits[best_threshold][1],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score`, `n_windows` and `toxic_windows` for each input row.

    Scoring uses only the text, without truncation, and requires no shuffle. A null or empty text has no
    windows and is scored like any short text without evidence. Null ids pass through, identical texts
    get identical scores, other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, score double, n_windows long, toxic_windows long"
    return map_batches(
        _select_texts(docs), partial(_score_batches, model=model), schema
    )


def window_gains(
    texts: pa.Array, dictionaries: CompressionDictionaries, window_words: int
) -> np.ndarray:
    """Return a histogram per text of the bytes the toxic dictionary saves per window, negative gains first."""
    codes, offsets = _encode_words(texts)
    word_counts = np.diff(offsets)
    window_counts = -(-word_counts // window_words)
    padded_codes = np.zeros(
        (window_counts.sum() * window_words, _CODES_PER_WORD), dtype="<u8"
    )
    padded_codes[
        concat_ranges(
            (np.cumsum(window_counts) - window_counts) * window_words, word_counts
        )
    ] = codes
    windows = np.pad(
        padded_codes.reshape(-1, window_words * _CODES_PER_WORD),
        [(0, 0), (0, _PADDING_CODES)],
    )
    gains = _compressed_lengths(windows, dictionaries.ordinary) - _compressed_lengths(
        windows, dictionaries.toxic
    )
    histograms = np.zeros((len(texts), 2 * _MAX_GAIN + 1), dtype=np.int32)
    bins = gains.clip(-_MAX_GAIN, _MAX_GAIN) + _MAX_GAIN
    np.add.at(histograms, (np.repeat(np.arange(len(texts)), window_counts), bins), 1)
    return histograms


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word, code) array with one row per word occurrence, and each text's start offset."""
    words, indices, offsets = split_words(texts)
    words = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
    codes = np.empty((len(words), _CODES_PER_WORD), dtype="<u8")
    for code_index, terms in enumerate(
        [*(pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS), words]
    ):
        terms = terms.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, terms.dictionary.to_pylist(), repeat(code_index)
            ),
            dtype="<u8",
        )
        codes[:, code_index] = hashes[terms.indices.to_numpy()]
    codes[:, :-1] *= pc.utf8_length(words).to_numpy()[:, None] > STEM_LENGTHS
    return codes[indices], offsets


def _compressed_lengths(windows: np.ndarray, content: bytes) -> np.ndarray:
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=4,
        min_match=5,
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(
        map(len, map(compress, windows)), dtype=np.int64, count=len(windows)
    )


def _add_minhash(batches: Batches) -> Batches:
    """Add `likeness`, a MinHash of word bigrams that near-duplicates usually share."""
    for batch in limit_batch_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        codes, offsets = _encode_words(batch["text"])
        hashes_per_text = (
            codes[start:end, -1].view(np.int64) for start, end in pairwise(offsets)
        )
        minhashes = [
            (31 * hashes + np.roll(hashes, 1)).min(initial=2**63 - 1)
            for hashes in hashes_per_text
        ]
        yield batch.append_column("likeness", pa.array(minhashes, pa.int64()))


def _count_codes(batches: Batches, folds: int) -> Batches:
    """Compute each code's document frequency by class and fold."""
    for batch in limit_batch_bytes(batches, "text", folds * _TEXT_BYTES_PER_BATCH):
        codes, offsets = _encode_words(batch["text"])
        codes_per_text = [
            pc.unique(codes[start:end].ravel().view(np.int64))
            for start, end in pairwise(offsets)
        ]
        groups = (
            batch["toxic"].to_numpy(zero_copy_only=False) * folds
            + batch["fold"].to_numpy()
        )
        encoded = pa.concat_arrays(codes_per_text).dictionary_encode()
        counts = np.zeros((2 * folds, len(encoded.dictionary)), dtype=np.int32)
        np.add.at(
            counts,
            (
                np.repeat(groups, [len(text_codes) for text_codes in codes_per_text]),
                encoded.indices.to_numpy(),
            ),
            1,
        )
        yield pa.record_batch(
            [encoded.dictionary, *counts], names=["code", *_count_columns(folds)]
        )


def _count_columns(folds: int) -> list[str]:
    return [
        f"{label}_{fold}" for label in ("ordinary", "toxic") for fold in range(folds)
    ]


def _train_dictionaries(
    examples: DataFrame, config: TrainingConfig
) -> list[CompressionDictionaries]:
    """Train one dictionary pair with each fold held out, followed by a final pair on all examples."""
    columns = _count_columns(config.folds)
    schema = comma_separated(["code long", *(f"{column} int" for column in columns)])
    counts = map_batches(examples, partial(_count_codes, folds=config.folds), schema)
    sums = exprs(*(f"coalesce(sum({column}), 0) AS {column}" for column in columns))
    counts = settle(
        counts.groupBy("code").agg(*sums).filter(f"{' + '.join(columns)} >= 3")
    )
    totals = counts.agg(F.count("*").alias("codes"), *sums).first().asDict()

    def build_candidate_expr(
        held_out_fold: int, class_label: str, other_label: str
    ) -> str:
        folds = [fold for fold in range(config.folds) if fold != held_out_fold]
        class_cols, other_cols = (
            [f"{label}_{fold}" for fold in folds]
            for label in (class_label, other_label)
        )
        class_share = (sum(map(totals.get, class_cols)) + 1) / (
            sum(map(totals.get, class_cols + other_cols)) + 2
        )
        count_exprs = (
            f"{' + '.join(class_cols)} AS here, {' + '.join(other_cols)} AS there"
        )
        return f"struct({held_out_fold} AS left_out, '{class_label}' AS label, {count_exprs}, {class_share}D AS share)"

    label_pairs = (("toxic", "ordinary"), ("ordinary", "toxic"))
    candidates = comma_separated(
        build_candidate_expr(fold, *pair)
        for fold in range(config.folds + 1)
        for pair in label_pairs
    )
    discriminative = counts.selectExpr("code", f"inline(array({candidates}))").filter(
        f"here / share > {config.min_contrast}D * there / (1 - share)"
    )
    # Log-likelihood ratio against equal frequency in both classes. Among n codes, chance alone reaches about ln n.
    llr_expr = "here * ln(here / share / (here + there)) + if(there > 0, there * ln(there / (1 - share) / (here + there)), 0)"
    llr_threshold = math.log(totals["codes"] + 1) - 2
    significant = discriminative.selectExpr("*", f"{llr_expr} AS surprise").filter(
        f"surprise > {llr_threshold}D"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY left_out, label ORDER BY surprise DESC, code)"
    )
    ranked = significant.selectExpr("left_out", "label", f"{rank_expr} AS rank", "code")
    top_codes = ranked.filter(f"rank <= {config.dictionary_codes}")

    contents = [
        {"toxic": bytearray(), "ordinary": bytearray()} for _ in range(config.folds + 1)
    ]
    # Put the most significant codes last, where back-references are cheapest to encode.
    for held_out_fold, label, _, code in sorted(top_codes.collect(), reverse=True):
        contents[held_out_fold][label] += code.to_bytes(8, "little", signed=True)
    return [
        CompressionDictionaries(bytes(content["toxic"]), bytes(content["ordinary"]))
        for content in contents
    ]


def _compute_out_of_fold_gains(
    batches: Batches, without_fold: Sequence[CompressionDictionaries], window_words: int
) -> Batches:
    for batch in limit_batch_bytes(
        batches, "text", len(without_fold) * _TEXT_BYTES_PER_BATCH
    ):
        for fold, dictionaries in enumerate(without_fold):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            gains = window_gains(held_out["text"], dictionaries, window_words)
            yield pa.record_batch(
                {
                    "toxic": held_out["toxic"],
                    "gains": pa.array(list(gains), pa.list_(pa.int32())),
                }
            )


def _calibration_features(gains: np.ndarray, threshold: int) -> np.ndarray:
    """Build the features: an intercept, and log-scaled window count, toxic window count and bytes saved per class."""
    toxic_mask = _GAINS >= threshold
    ordinary_mask = _GAINS <= -threshold
    totals = (
        gains
        @ np.array(
            [
                np.ones_like(_GAINS),
                toxic_mask,
                toxic_mask * _GAINS,
                ordinary_mask * -_GAINS,
            ]
        ).T
    )
    return np.column_stack([np.ones(len(gains)), np.log1p(totals)])


def _score_batches(batches: Batches, model: ToxicityModel) -> Batches:
    for batch in limit_batch_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        gains = window_gains(batch["text"], model.dictionaries, model.window_words)
        doc_scores, flagrant_scores = (
            probability(
                _calibration_features(histograms, model.window_threshold), model.weights
            )
            for histograms in (gains, gains * (_GAINS >= model.flagrant_threshold))
        )
        has_flagrant = gains[:, _GAINS >= model.flagrant_threshold].any(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": np.maximum(doc_scores, flagrant_scores * has_flagrant),
                "n_windows": gains.sum(axis=1),
                "toxic_windows": gains[:, _GAINS >= model.window_threshold].sum(axis=1),
            }
        )
