"""Shared document schema and SQL helpers. A document has a nullable integer `doc_id` and a nullable `text`.

Ids need not be unique. Rows with the same id and text are treated as one document and all get the
same result. Extra input columns are kept separate from operator columns to avoid name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key of two non-null integers that identifies a document. Null ids sort last.
DOCUMENT_KEY = ["id_key", "text_key"]
_MAX_ID = 2**63 - 1

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` (empty if null), the `DOCUMENT_KEY` columns, and the input row as the struct `original`."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(text), '') AS text",
        f"coalesce(bigint(doc_id), {_MAX_ID}L) AS id_key",
        "xxhash64(doc_id IS NULL, coalesce(string(text), '')) AS text_key",
        "struct(*) AS original",
    )


def words_expr(text: str) -> str:
    """Return a SQL expression that tokenises `text` on ASCII whitespace."""
    return f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)"


def with_columns_evaluated_once(
    df: DataFrame, **expressions: str | Column
) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst inlines an ordinary column into the lambda or filter that uses it, where it is then
    re-evaluated for every array element. Wrapping the columns in a generator prevents this inlining.
    """
    columns = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in expressions.items()
    ]
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def let(body: str, **bindings: str) -> str:
    """Return a SQL expression that evaluates `body` with the given variable bindings.

    Each binding is evaluated once and may reference earlier ones. Unlike `with_columns_evaluated_once`,
    this does not copy the row, so it suits large intermediate arrays.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def window_hashes(tokens: str, width: int) -> str:
    """Return a SQL expression that hashes every sliding window of `width` tokens, in order.

    The window width doubles on each pass, so this takes log2(width) passes instead of `width`.
    """
    hashes_expr = f"transform({tokens}, token -> xxhash64(token))"
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes_expr = let(
            f"transform(slice(runs, {step + 1}, size(runs)), (run, i) -> xxhash64(runs[i], run))",
            runs=hashes_expr,
        )
    return hashes_expr
