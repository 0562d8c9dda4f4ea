"""Select the most frequent values per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.skew import materialize_if_large


def top_per_group(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, measure: str
) -> DataFrame:
    """Return the value with the largest measure in each group.

    Ties resolve to the smallest value, and null is returned only if the group has no other value.
    Uses an aggregate rather than a window so that large groups are reduced map-side.
    """
    top_expr = F.expr(
        f"min(struct({value_col} IS NULL AS missing, -{measure} AS negated, {value_col})) AS best"
    )
    return (
        counts.groupBy(*group_cols)
        .agg(top_expr)
        .selectExpr(*group_cols, f"best.{value_col}", f"-best.negated AS {measure}")
    )


def top_per_group_with_ties(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measure: str,
    ties_col: str,
) -> DataFrame:
    """Return all rows tied for the largest measure in each group, with the number of tied rows in `ties_col`.

    Aggregates and joins back, because a window would send a group and all its ties to a single task.
    """
    counts = materialize_if_large(counts)
    tie_counts = counts.groupBy(*group_cols, measure).agg(
        F.expr(f"count(*) AS {ties_col}")
    )
    group_max = (
        tie_counts.groupBy(*group_cols)
        .agg(F.expr(f"max(struct({measure}, {ties_col})) AS top"))
        .select(*group_cols, "top.*")
    )
    top_rows = look_up(
        counts,
        Lookup(group_max, [*group_cols, measure], null_safe=group_cols),
        spread_by=[value_col],
    )
    return top_rows.select(*group_cols, value_col, measure, ties_col)
