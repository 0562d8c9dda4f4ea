"""Tests for quality metrics against a Python reference, and for filtering deliberately corrupted texts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from orderloom.llm.quality import (
    LanguageReference,
    QualityRules,
    assess_quality,
    fit_references,
    filter_by_quality,
)
from orderloom.llm.queries import document_quality
from orderloom.statements import statement
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_prose,
    words,
)


def counts(text: str | None) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_counts_match_python_and_determine_result_without_references(spark):
    repeated_line = generate_prose(1, 9)
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        f"{repeated_line}\n{generate_prose(2, 42)}\n{repeated_line}",
        f"{repeated_line}\n{generate_prose(2, 41)}\n{repeated_line}",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*repetitive_texts, "x\n\n \nx\nx\r\n \n<#>", "ab " * 20_000]),
    ]
    assessed_df = assess_quality(documents(spark, rows), [])
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    assert_rows(
        assessed_df, columns, *((doc_id, *counts(text)) for doc_id, text in rows)
    )


def test_word_distance_is_bias_corrected_jensen_shannon_and_null_below_min_words(spark):
    reference = LanguageReference(
        "xx", [0.8, 0.2, 0, 0, 0, 0], {"the": 0.5, "of": 0.25}
    )
    docs_df = documents(spark, [(1, "The " * 10 + "other " * 30), (2, "the " * 29)])
    assessed_df = assess_quality(docs_df, [reference], QualityRules(word_guard=30))
    observed = [0.25, 0, 0.75]
    expected = [0.5, 0.25, 0.25]
    divergence = sum(
        x * math.log2(2 * x / (p + q)) / 2
        for p, q in zip(observed, expected)
        for x in (p, q)
        if x
    )
    distance = math.sqrt(divergence - 2 / (8 * math.log(2) * 40))
    assert dict(collect_rows(assessed_df, "doc_id", "word_distance").keys()) == {
        1: pytest.approx(distance),
        2: None,
    }
    assert_no_python_udfs(assessed_df)


def test_filters_junk_even_when_its_duplicates_are_a_third_of_corpus(spark):
    clean_rows = [(doc_id, generate_prose(doc_id, 200), "en") for doc_id in range(40)]
    mislabelled_rows = [(40, generate_prose(40), "zz"), (41, generate_prose(41), None)]
    junk_texts = [
        " ".join(f"{word}$$$" for word in words(generate_prose(50))),
        " | ".join(word for word in words(generate_prose(51, 400)) if len(word) > 4),
        generate_prose(52).upper(),
    ]
    junk_rows = [
        (100 + i, text, "en")
        for i, text in enumerate([*junk_texts, *[junk_texts[0]] * 20])
    ]
    docs_df = documents(
        spark, [*clean_rows, *mislabelled_rows, *junk_rows, (None, None, None)]
    )
    filtered_df = filter_by_quality(docs_df, fit_references(docs_df))
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filter_by_quality(docs_df)
    ) == collect_rows(filtered_df)
    assert_rows(
        filtered_df, "doc_id words", *((doc_id, "extra") for doc_id in range(42))
    )


def generate_foreign_prose(seed: int, suffix: str) -> str:
    """Generate prose in a synthetic language by appending a suffix to short words."""
    return " ".join(
        word + suffix if len(word) < 5 else word
        for word in words(generate_prose(seed, 200))
    )


def test_language_below_a_thousandth_of_corpus_uses_its_own_reference(spark):
    english_rows = [
        (doc_id, generate_prose(doc_id, 30), "en") for doc_id in range(100, 14_100)
    ]
    rare_language_rows = [
        (doc_id, generate_foreign_prose(doc_id, "ü"), "xx") for doc_id in range(11)
    ]
    junk_row = (
        11,
        " ".join(word for word in words(generate_prose(11, 400)) if len(word) > 5),
        "xx",
    )
    docs_df = documents(spark, [*english_rows, *rare_language_rows, junk_row])
    fitted_references = fit_references(docs_df)
    assert [reference.language for reference in fitted_references] == ["en", "xx"]
    for references in (None, fitted_references):
        filtered_df = assess_quality(docs_df, references).filter(
            "doc_id < 100 AND kept"
        )
        assert_rows(
            filtered_df, "doc_id language", *((doc_id, "xx") for doc_id in range(11))
        )
        assert_no_python_udfs(filtered_df)


def test_language_without_reference_uses_char_distance_but_not_word_distance(
    spark, as_if_large
):
    english_rows = [(doc_id, generate_prose(doc_id, 200), "en") for doc_id in range(20)]
    docs_df = documents(
        spark,
        [
            *english_rows,
            (20, generate_foreign_prose(20, "ü"), "xx"),
            (21, generate_foreign_prose(21, "ü").upper(), "xx"),
        ],
    )
    assert_rows(
        filter_by_quality(docs_df), "doc_id", *((doc_id,) for doc_id in range(21))
    )
    assert_rows(
        filter_by_quality(docs_df.drop("lang"), fit_references(docs_df)),
        "doc_id",
        *((doc_id,) for doc_id in range(20)),
    )


def test_empty_input_returns_no_references_or_rows(spark):
    docs_df = documents(spark, [])
    assert fit_references(docs_df) == [] and assess_quality(docs_df, []).isEmpty()


def test_sample_counts_match_sql_and_filter_agrees_with_labels(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    ignored_columns = ["kept", "language", "char_distance", "word_distance"]
    connection = assert_matches_sql(
        document_quality(spark, sample_dir),
        statement("text_counts"),
        sample_dir,
        ignored_columns,
    )
    accuracy_sql = "SELECT avg((kept = (quality = 1))::INT) FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert connection.sql(accuracy_sql).fetchall()[0][0] > 0.98
