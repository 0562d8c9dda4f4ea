"""Helpers for building multi-column SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for `agg` and `groupBy`, which don't accept expression strings."""
    return [F.expr(expression) for expression in expressions]


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {alias}" for alias, expression in expressions.items()]


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions)})"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate for rows with a null in any given column. Explicit IS NULL checks can use Parquet null counts."""
    return any_of(f"{column} IS NULL" for column in columns)


def all_not_null(columns: Iterable[str]) -> str:
    return all_of(f"{column} IS NOT NULL" for column in columns)


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an expression listing the names of true conditions, comma-separated in input order; empty string if none."""
    case_exprs = comma_separated(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {case_exprs})"


def null_column_names(columns: Iterable[str]) -> str:
    return names_where({column: f"{column} IS NULL" for column in columns})


def row_digest(columns: Iterable[str]) -> str:
    """Build a SHA-256 row hash expression that distinguishes nulls from empty strings."""
    return f"unhex(sha2(to_json(array({comma_separated(f'string({column})' for column in columns)})), 256))"


def row_fingerprint(columns: Sequence[str], prefix: str) -> dict[str, str]:
    """Return two expressions, keyed by column name, that together form a 128-bit row hash.

    Much cheaper than `row_digest`, but vulnerable to crafted collisions. Data quality checks use it
    to shuffle 16 bytes instead of long strings; it never determines which rows are loaded.
    """
    # xxhash64 skips nulls, so also hash a bitmask of their positions.
    null_mask = " + ".join(
        f"if({column} IS NULL, {1 << position}L, 0L)"
        for position, column in enumerate(columns)
    )
    return {
        f"{prefix}_1": f"xxhash64(1, {null_mask}, {comma_separated(columns)})",
        f"{prefix}_2": f"xxhash64(2, {null_mask}, {comma_separated(reversed(columns))})",
    }


def stack_expr(rows: Iterable[Iterable[str]], output_columns: Iterable[str]) -> str:
    """Build a `stack` expression that unpivots one row into several. Each entry of `rows` has one expression per output column."""
    values = [comma_separated(row) for row in rows]
    return f"stack({len(values)}, {comma_separated(values)}) AS ({comma_separated(output_columns)})"
