"""Tests for detecting benchmark items with substituted numbers, names and units. All questions are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    drop_contaminated,
    detect_contamination,
    with_template,
)
from orderloom.llm.queries import benchmark_contamination
from tests.comparing import assert_rows, connect, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_prose,
    table,
)

QUESTION_TEMPLATE = (
    "{} walks {} and {} walks {} further, so how far does {} walk after {} stops?"
)
QUESTION = QUESTION_TEMPLATE.format("Ann", "3 km", "Bob", "2 km", "Bob", "Ann")
SHORT_QUESTION = "which of these animals is unable to swim at all"


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_numbers_names_and_units_become_typed_placeholders(spark):
    texts_df = spark.sql(
        "SELECT 'Émile paid $1,200.50 or 5% for twelve kg in a day, NOT more' AS text"
    )
    expected = "<name> paid <unit> <number> or <number> <unit> for <number> <unit> in a day not more"
    assert with_template(texts_df).first().template == expected.split()
    assert_no_python_udfs(with_template(texts_df))


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.MAX_BROADCAST_WINDOWS])
def test_detects_only_consistent_substitutions(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    injected_texts = {
        1: QUESTION,
        2: QUESTION_TEMPLATE.format(
            "Zoë", "ten miles", "Yuri", "4.5 miles", "Yuri", "Zoë"
        ),
        3: QUESTION.upper().replace(" ", "!!\n"),
        4: QUESTION.lower(),
        5: f"{SHORT_QUESTION.capitalize()}. {QUESTION}",
        6: QUESTION_TEMPLATE.format("Zoë", "7 km", "Yuri", "4 km", "Xena", "Will"),
        7: QUESTION_TEMPLATE.format("Zoë", "7 km", "Zoë", "4 km", "Zoë", "Zoë"),
        8: " ".join(QUESTION.split()[:10]),
    }
    rows = [
        (doc_id, f"{generate_prose(doc_id)} {text} {generate_prose(-doc_id)}")
        for doc_id, text in injected_texts.items()
    ]
    benchmark_df = benchmark(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, SHORT_QUESTION),
            (3, None),
            (4, ""),
            (5, "the of and"),
        ],
    )
    result_df = detect_contamination(
        documents(spark, [*rows, rows[0], *EDGE_CASE_ROWS]), benchmark_df
    )
    assert_rows(
        result_df.selectExpr("*", "array_join(item_ids, ',') AS items"),
        "doc_id contaminated items reparameterised",
        *[(doc_id, True, "1", doc_id == 2) for doc_id in (1, 1, 2, 3, 4)],
        (5, True, "1,2", False),
        (903, True, "5", False),
        *[
            (doc_id, False, "", False)
            for doc_id in (
                6,
                7,
                8,
                *(row[0] for row in EDGE_CASE_ROWS if row[0] != 903),
            )
        ],
    )
    assert " the of and " in dict(EDGE_CASE_ROWS)[903]


def test_detects_short_and_mostly_numeric_items(spark):
    mean_item = "What is the mean of 12, 15, 18, 21, 24, 27, 30 and 33?"
    series_item = "Continue: 2, 3, 5, 7, 11, 13, 17, 19, 23"
    short_item = "Who painted the Blue Heron?"
    injected_texts = [
        mean_item,
        series_item,
        short_item.upper(),
        "Quux",
        mean_item.replace("15", "16"),
    ]
    injected_texts += [
        series_item.replace("23", "29"),
        short_item.replace("Blue", "Grey"),
        "What is the mean of 12, 15, 18?",
    ]
    rows = [
        (doc_id, f"{generate_prose(doc_id)} {text}")
        for doc_id, text in enumerate(injected_texts)
    ]
    result_df = detect_contamination(
        documents(spark, rows),
        benchmark(spark, enumerate([mean_item, series_item, short_item, "quux", "?!"])),
    )
    assert_rows(
        result_df.selectExpr("*", "array_join(item_ids, ',') AS items"),
        "doc_id contaminated items reparameterised",
        *[(doc_id, True, str(doc_id), False) for doc_id in range(4)],
        (4, True, "0", True),
        *[(doc_id, False, "", False) for doc_id in (5, 6, 7)],
    )


def test_handles_null_document_and_item_ids(spark, as_if_large):
    docs_df = documents(spark, [(None, QUESTION), (None, generate_prose(1)), (2, None)])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(None, QUESTION)]))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, "doc_id text", (None, generate_prose(1)), (2, None))


def test_handles_empty_documents_or_benchmark(spark):
    assert_rows(
        detect_contamination(documents(spark, [(1, QUESTION)]), benchmark(spark, [])),
        "contaminated",
        (False,),
    )
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, QUESTION)])
    ).isEmpty()


def test_flags_all_verbatim_matches_in_sample_with_few_extras(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    verbatim_sql = "SELECT DISTINCT doc_id FROM documents AS d JOIN benchmark AS b ON contains(d.text, b.text)"
    verbatim_ids = set(connect(sample_dir).sql(verbatim_sql).fetchall())
    flagged_ids = set(
        collect_rows(
            benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
