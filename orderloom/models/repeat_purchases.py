"""Predict which customers will order in the next quarter.

The model is trained on a feature snapshot from one quarter earlier, whose outcomes are known, and
scores the same features as of the start date. Orders on or after that date cannot leak into a score.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal
from orderloom.functions.rows import exprs, alias_exprs
from orderloom.storage.scratch import materialize

HORIZON_MONTHS = 3
FEATURES = ("orders", "recent_orders", "days_since_last", "days_since_first")
# Features are log-scaled and rounded, which groups customers into a bounded number of bins. The
# optimiser iterates over the bins, weighted by their exact counts, instead of over all customers.
STEPS_PER_LOG_UNIT = 3
# Fallback score when there is no earlier quarter to train on.
UNINFORMED_SCORE = 0.5


def score_customers(facts: DataFrame, start: date) -> DataFrame:
    """Return the three-month repurchase probability and actual outcome for customers who ordered before `start`."""
    start_expr = date_literal(start)
    snapshots = exprs(
        f"{_feature_snapshot_expr(f'add_months({start_expr}, -{HORIZON_MONTHS})')} AS earlier",
        f"{_feature_snapshot_expr(start_expr)} AS current",
    )
    customers = materialize(
        facts.groupBy("customer_id").agg(*snapshots).filter("current.orders > 0")
    )
    return customers.selectExpr(
        "customer_id",
        "current.orders AS prior_orders",
        "current.days_since_last",
        "current.ordered_again",
        f"{_fit_score_expr(customers)} AS score",
    )


def _feature_snapshot_expr(cutoff: str) -> str:
    """Build an aggregate expression for a customer's `FEATURES` before `cutoff` and the `ordered_again` label."""
    is_prior = f"order_created_date < {cutoff}"
    lookback_start = f"add_months({cutoff}, -{HORIZON_MONTHS})"
    horizon_end = f"add_months({cutoff}, {HORIZON_MONTHS})"
    return f"""struct(
        count_if({is_prior}) AS orders,
        count_if({is_prior} AND order_created_date >= {lookback_start}) AS recent_orders,
        datediff({cutoff}, max(order_created_date) FILTER (WHERE {is_prior})) AS days_since_last,
        datediff({cutoff}, min(order_created_date) FILTER (WHERE {is_prior})) AS days_since_first,
        count_if(order_created_date >= {cutoff} AND order_created_date < {horizon_end}) > 0 AS ordered_again)"""


def _log_feature_expr(snapshot: str, name: str) -> str:
    return f"rint({STEPS_PER_LOG_UNIT} * ln(1 + {snapshot}.{name}))"


def _fit_score_expr(customers: DataFrame) -> str:
    """Train on the `earlier` snapshot and return a SQL expression that scores the `current` snapshot."""
    features = alias_exprs(
        {name: _log_feature_expr("earlier", name) for name in FEATURES}
    )
    bin_columns = exprs(*features, "int(earlier.ordered_again) AS label")
    bin_counts = (
        customers.filter("earlier.orders > 0")
        .groupBy(*bin_columns)
        .agg(F.expr("count(*) AS customers"))
    )
    # A fixed row order makes the coefficients bit-for-bit reproducible.
    sorted_bins = materialize(
        bin_counts.repartition(1).sortWithinPartitions(*FEATURES, "label")
    )
    base_rate = sorted_bins.selectExpr(
        "sum(label * customers) / sum(customers)"
    ).first()[0]
    if base_rate in (None, 0, 1):
        return f"{UNINFORMED_SCORE if base_rate is None else base_rate}D"
    training_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(sorted_bins)
    model = LogisticRegression(weightCol="customers", regParam=0.001, tol=1e-4).fit(
        training_df
    )
    terms = " + ".join(
        f"{weight}D * {_log_feature_expr('current', name)}"
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {terms})))"
