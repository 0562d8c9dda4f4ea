"""Tests for toxicity scoring on held-out documents. All insults are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orderloom.llm.queries import read_table, toxicity_scores
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, table, words

INSULTS = ["grolk", "Snurf!", "wumpish", "yx"]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_text(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(generate_prose(seed))
    for insult in rng.sample(INSULTS, 3 * (seed % 5 == 0)):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where a third of the examples are duplicates of one toxic text.

    The benign words in that text must not cause other documents to be flagged.
    """
    train_rows = [
        (doc_id, generate_text(doc_id if doc_id < 200 else 0)) for doc_id in range(300)
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(300)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 0),
        (900, 0),
        (901, 1),
        (903, 0),
        (908, 0),
    ]
    return fit_toxicity(
        documents(spark, [*train_rows, *EDGE_CASE_ROWS]),
        labels(spark, [*label_rows, *edge_case_labels]),
    )


def test_flags_only_unseen_documents_containing_insults(spark, model):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(1000, 1100)]
    scores = collect_rows(
        score_toxicity(documents(spark, [*rows, (1, generate_prose(0))]), model),
        "doc_id",
        "score",
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(
        range(1000, 1100, 5)
    )


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_prose(1, 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} {' '.join(INSULTS * 3)}"),
    ]
    scores = list(
        collect_rows(
            score_toxicity(documents(spark, rows), model), "doc_id", "score"
        ).elements()
    )
    assert len(scores) == len(rows)
    assert [doc_id for doc_id, score in scores if not 0 <= score < 0.5] == [2]


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, generate_text(0))]), empty_model)
        .first()
        .score
        < 0.5
    )
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_meets_recall_and_precision_thresholds_on_held_out_sample(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scored_df = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_rows(scored_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
