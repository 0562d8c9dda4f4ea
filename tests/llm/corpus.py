"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from".split()
)
_SYLLABLES = "ba ke lo mi nu ra se ti vo za pel dor fin gau".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "words tokens lines original id_key text_key kept fingerprint ids score rarity weight start payload".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int = 120, line_words: int = 40) -> str:
    """Generate a mix of synthetic and common words. Each line is capitalized and ends with a full stop."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(
                _COMMON_WORDS, [1 / rank for rank in range(1, len(_COMMON_WORDS) + 1)]
            )[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    line_lengths = (
        min(line_words, num_words - start) for start in range(0, num_words, line_words)
    )
    return "\n".join(
        " ".join(generate_word() for _ in range(line_length)).capitalize() + "."
        for line_length in line_lengths
    )


# Nulls, empty and very long texts, special characters, a duplicate id and exact duplicate rows.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n"),
    (903, generate_prose(903, 30_000, line_words=15_000)),
    (904, "x" * 20_000),
    (905, "İSTANBUL ǅ ß 😀 é \x00 <|endoftext|> 中文\x0bend\x1c "),
    (906, generate_prose(906)),
    (906, generate_prose(907)),
    (908, generate_prose(908)),
    (908, generate_prose(908)),
    (None, generate_prose(909)),
    (None, None),
    (-5, generate_prose(910)),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, followed by `CONFLICTING_COLUMN_NAMES` and a column with a dotted name."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = (
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    )
    return spark.createDataFrame(arrow_table).selectExpr("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
