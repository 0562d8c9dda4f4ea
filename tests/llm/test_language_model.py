"""Tests comparing the succinct data structures with plain arrays, and the sharded model with a dict-based reference."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import parcels
from orderloom.llm.elias_fano import EliasFano, TrieLevel
from orderloom.llm.language_model import (
    Discounts,
    score_corpus,
    score_documents,
    train_language_model,
)
from orderloom.llm.ngram_trie import PROBABILITIES, quantize
from orderloom.llm.parcels import pack_columns, sum_by_key, unpack_columns
from orderloom.llm.queries import language_model_scores
from orderloom.llm.vocabulary import END, encode_corpus
from orderloom.statements import statement
from tests.comparing import assert_rows, connect, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, words

NUMBERS = st.lists(
    st.integers(0, 50) | st.integers(0, 2**20) | st.integers(0, 2**60),
    min_size=1,
    max_size=60,
)


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_lookups_match_sorted_array(values, queries):
    values, queries = np.sort(values), np.array(queries + values)
    encoded = EliasFano.of(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        encoded.successor(queries).tolist() == np.searchsorted(values, queries).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.RandomState(1).randint(0, 2**24, 2**16))
    encoded = EliasFano.of(values)
    assert 8 * sum(part.nbytes for part in encoded) / len(values) < 8 + 2.5
    assert (
        encoded.successor(values[40_000:40_100] + 1)
        == np.searchsorted(values, values[40_000:40_100] + 1)
    ).all()


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_lookup_is_scoped_to_parent(children):
    nodes = sorted(children)
    parents, keys = np.array(nodes, dtype=np.int64).reshape(-1, 2).T
    level = TrieLevel.from_arrays(
        TrieLevel.of(parents, keys, np.zeros(len(nodes), np.uint8), 6).arrays()
    )
    queries = [(parent, key) for parent in range(-1, 6) for key in range(25)]
    assert level.find(*np.array(queries).T).tolist() == [
        nodes.index(pair) if pair in children else -1 for pair in queries
    ]


def test_column_packing_and_sum_by_key_support_ids_beyond_32_bits():
    table = np.array(
        [[2**36, 5, 2**36, 2**36], [2**36, 1, 2**36, 0], [7, 7, 7, 7], [1, 2, 3, 4]]
    )
    assert unpack_columns(pack_columns(table)).tolist() == table.tolist()
    assert sum_by_key(table).T.tolist() == [
        [5, 1, 7, 2],
        [2**36, 0, 7, 4],
        [2**36, 2**36, 7, 4],
    ]


class ReferenceTrigramModel:
    def __init__(
        self,
        texts: list[str | None],
        discounts: Discounts,
        round_fn=lambda value: value,
    ):
        self.discounts, self.rounded = discounts, round_fn
        self.after = defaultdict(Counter)
        for *context, word in (
            trigram for text in texts for trigram in self.trigrams(text)
        ):
            for length in range(3):
                self.after[tuple(context[2 - length :])][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [END, END, *words(ascii_lower(text)), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, prev_prev_word: str, prev_word: str, word: str) -> float:
        prob = (self.after[()][word] + 1) / (self.totals[()] + len(self.after[()]) + 1)
        for context, discount in (
            ((prev_word,), self.discounts.bigram),
            ((prev_prev_word, prev_word), self.discounts.trigram),
        ):
            if counts := self.after.get(context):
                discounted_count = max(counts[word] - discount, 0)
                backoff_mass = discount * len(counts)
                prob = (
                    self.rounded(discounted_count / self.totals[context])
                    + self.rounded(backoff_mass / self.totals[context]) * prob
                )
        return prob

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(*trigram)) for trigram in self.trigrams(text)
        )


def to_one_byte(probability: float) -> float:
    return probability and PROBABILITIES[quantize(probability)]


def generate_skewed_texts(seed: int) -> list[str]:
    """Generate texts in which a single bigram accounts for a third of all tokens."""
    rng = random.Random(seed)
    phrases = ["Of the"] * 10 + [f"w{i}" for i in range(40)]
    return [" ".join(rng.choices(phrases, k=rng.randint(0, 60))) for _ in range(80)]


def assert_scores(
    scored_df, reference_model: ReferenceTrigramModel, texts: list[str | None]
) -> None:
    actual = sorted(collect_rows(scored_df, "n_tokens", "score").elements())
    expected = sorted(
        (len(reference_model.trigrams(text)), reference_model.score(text))
        for text in texts
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-5, abs=1e-4)


@pytest.mark.parametrize("context", [("of", "the"), ("w1", "of"), ("never", "seen")])
def test_model_probabilities_sum_to_one(context):
    reference_model = ReferenceTrigramModel(
        generate_skewed_texts(1), Discounts(), to_one_byte
    )
    total = sum(
        reference_model.probability(*context, word)
        for word in [*reference_model.after[()], "unknown"]
    )
    assert total == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "discounts, tokens, fan_out",
    [(Discounts(), 10**6, 512), (Discounts(0.5, 0.75), 1500, 6)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, monkeypatch, discounts, tokens, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rows = [*enumerate(generate_skewed_texts(1)), *EDGE_CASE_ROWS]
    corpus = encode_corpus(
        documents(spark, rows).repartition(3), F.expr("doc_id % 7 <> 2")
    )
    model = train_language_model(corpus, str(tmp_path / "the model"), discounts, tokens)
    train_texts = [
        text
        for doc_id, text in rows
        if doc_id is not None and math.fmod(doc_id, 7) != 2
    ]
    reference_model = ReferenceTrigramModel(train_texts, discounts, to_one_byte)
    assert_scores(
        score_corpus(corpus, model), reference_model, [text for _, text in rows]
    )

    unseen_texts = [*generate_skewed_texts(2), "wholly unknown of the words"]
    assert_scores(
        score_documents(documents(spark, enumerate(unseen_texts)), model),
        reference_model,
        unseen_texts,
    )


def test_singleton_trigram_scores_higher_than_unseen_trigram(spark, tmp_path):
    # The held-out text has the same unigram and bigram frequencies as the first text; only its trigram count differs.
    corpus = encode_corpus(
        documents(spark, enumerate(["a b c", "d b e", "a b e"])), F.expr("doc_id < 2")
    )
    scored_df = score_corpus(corpus, train_language_model(corpus, str(tmp_path)))
    scores = dict(collect_rows(scored_df, "doc_id", "score").keys())
    assert scores[0] == scores[1] > scores[2]


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_model_assigns_probability_one_to_unknown_tokens(spark, tmp_path, rows):
    corpus = encode_corpus(documents(spark, rows), F.lit(False))
    scored_df = score_corpus(corpus, train_language_model(corpus, str(tmp_path)))
    assert_rows(
        scored_df, "n_tokens n_known unigram_score score", *[(3, 0, 0, 0)] * len(rows)
    )


def test_sample_unigram_scores_match_sql_and_trigrams_score_higher(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    expected = (
        connect(sample_dir)
        .sql(statement("unigram_scores"))
        .to_arrow_table()
        .sort_by("doc_id")
    )
    result = language_model_scores(spark, sample_dir).toArrow().sort_by("doc_id")
    for column in expected.column_names:
        assert result[column].to_pylist() == pytest.approx(
            expected[column].to_pylist(), rel=1e-9
        )
    held_out = result.filter(result["held_out"])
    assert sum(held_out["score"].to_pylist()) > sum(held_out["base_score"].to_pylist())
