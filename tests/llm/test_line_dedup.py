"""Tests for the line deduplication similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderloom.llm import line_dedup
from orderloom.llm.line_dedup import LineMatching, dedup_lines, drop_repeated_lines
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_prose,
    words,
)


def deduplicate_lines_brute_force(
    rows: list[tuple], matching: LineMatching
) -> list[tuple]:
    seen_token_sets, deduped_rows, threshold = [], [], Fraction(*matching.ratio)
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            tokens = set(words(line.lower()))
            is_eligible = len(tokens) >= matching.min_tokens
            if not is_eligible or all(
                len(tokens & seen) < threshold * len(tokens | seen)
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets += [tokens] * is_eligible
        deduped_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(text.split("\n")) - len(retained_lines),
            )
        )
    return deduped_rows


def generate_near_duplicate_lines(seed: int) -> list[tuple]:
    """Generate documents whose lines vary in length and similarity. A third of the lines are variants of one line."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(700)]
    base_lines = [
        rng.sample(vocabulary, size)
        for size in (30, 1, 2, 3, 4, 5, 5, 8, 9, 10, 20, 119, 125, 250, 400)
    ]

    def generate_variant() -> str:
        tokens = list(base_lines[0] if rng.random() < 1 / 3 else rng.choice(base_lines))
        for _ in range(rng.randint(0, 1 + len(tokens) // 4)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        return (
            rng.choice([" ", " ", "\t", "  "])
            .join(tokens)
            .replace("w1", rng.choice(["w1", "W1"]))
        )

    return [
        (doc_id, "\n".join(generate_variant() for _ in range(5)))
        for doc_id in range(120)
    ]


@pytest.mark.parametrize(
    "matching",
    [
        LineMatching(),
        LineMatching(0.5, min_tokens=1, rarity_cells=1),
        LineMatching(1, rarity_cells=9000),
    ],
)
def test_dedup_matches_brute_force(spark, matching):
    rows = generate_near_duplicate_lines(seed=1)
    assert_rows(
        dedup_lines(documents(spark, rows), matching),
        "doc_id text n_removed",
        *deduplicate_lines_brute_force(rows, matching),
    )


def test_dedup_matches_brute_force_on_large_input_path(spark, as_if_large):
    rows = generate_near_duplicate_lines(seed=2)
    assert_rows(
        dedup_lines(documents(spark, rows)),
        "doc_id text n_removed",
        *deduplicate_lines_brute_force(rows, LineMatching()),
    )


def test_removed_lines_still_match_later_lines_and_edge_cases_pass_through(spark):
    chained_rows = [
        (1, "a b c d"),
        (2, "a b c d e\n\nok"),
        (3, "b c d e"),
        (None, f"D C B A\n{generate_prose(1, 9)}"),
        (4, "ok"),
    ]
    docs_df = documents(spark, [*chained_rows, *EDGE_CASE_ROWS])
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df,
        "doc_id text",
        (1, "a b c d"),
        (2, "\nok"),
        (None, generate_prose(1, 9)),
        *EDGE_CASE_ROWS,
    )
    assert_no_python_udfs(deduped_df)


def test_deduplicates_short_lines_so_duplicate_documents_are_fully_removed(spark):
    text = f"Read more\n{generate_prose(1, 30)}\n\nThanks\n{'ha ' * 50}"
    docs_df = documents(
        spark, [(1, text), (2, text), (3, "MORE read\n\nRead\nread\nRead more now")]
    )
    assert_rows(
        drop_repeated_lines(docs_df),
        "doc_id text",
        (1, text),
        (3, "\nRead\nRead more now"),
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineMatching(threshold=0)


def test_tokenizes_on_ascii_whitespace_without_regex_extraction(
    spark, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or original_write(df))
    )
    rows = [(1, "a b é d e\n \t"), (2, " E\td\vÉ\fb  a\r\n \t\na b é d e")]
    assert_rows(
        dedup_lines(documents(spark, rows)),
        "doc_id text n_removed",
        *deduplicate_lines_brute_force(rows, LineMatching()),
    )
    plans = capsys.readouterr().out
    assert "split(" in plans and "regexp_extract_all" not in plans


def test_token_ranking_does_not_retokenize(spark, monkeypatch, capsys):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    deduped_df = dedup_lines(documents(spark, [(1, "a b c d"), (2, "x\na b c d e\n")]))
    assert_rows(deduped_df, "doc_id text", (1, "a b c d"), (2, "x\n"))
    ranking_plans = [
        plan
        for plan in plans
        if "log2(" in plan.lower() or "monotonically_increasing_id" in plan
    ]
    assert len(ranking_plans) == 2 and not any(
        "split(" in plan for plan in ranking_plans
    )


def test_words_with_32_bit_hash_collision_stay_distinct(spark):
    words_df = spark.range(300_000).selectExpr("concat('w', id) AS word")
    hash_groups_df = words_df.groupBy(F.hash(F.xxhash64("word"))).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = hash_groups_df.filter("size(words) = 2").first().words
    rows = list(
        enumerate(
            [
                word_a,
                word_b,
                f"a b c {word_a}",
                f"a b c {word_b}",
                f"{word_a} {word_b} x y",
                f"{word_a} {word_b} x y z",
            ]
        )
    )
    assert_rows(
        dedup_lines(documents(spark, rows)),
        "doc_id text n_removed",
        *deduplicate_lines_brute_force(rows, LineMatching()),
    )


def test_lines_of_very_different_lengths_do_not_share_join_key(spark):
    token_sets_df = spark.sql(
        "SELECT * FROM VALUES (1L, 10), (2L, 30), (3L, 33), (4L, 90) AS sets(set_id, size)"
    ).selectExpr(
        "*",
        "struct(set_id AS id_key) AS line",
        "array(7) AS prefix",
        "0L AS low",
        "0L AS high",
    )
    size_ranges_df = (
        line_dedup._build_postings(token_sets_df, LineMatching())
        .groupBy("key")
        .agg(F.min("size"), F.max("size"))
    )
    assert_rows(
        size_ranges_df, "min(size) max(size)", (10, 10), (30, 30), (30, 33), (90, 90)
    )


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_finds_pairs_at_similarity_threshold_for_every_length(spark, threshold):
    matching, texts = LineMatching(threshold), []
    numerator, denominator = matching.ratio
    for size in range(1, 140):
        for extra_tokens in (0, 1):
            tokens = [
                f"w{size}.{extra_tokens}.{position}"
                for position in range(size * denominator // numerator + extra_tokens)
            ]
            texts += sorted(
                [" ".join(tokens[:size]), " ".join(tokens)], reverse=size % 2 == 0
            )
    rows = list(enumerate(texts))
    assert_rows(
        dedup_lines(documents(spark, rows), matching),
        "doc_id text n_removed",
        *deduplicate_lines_brute_force(rows, matching),
    )
