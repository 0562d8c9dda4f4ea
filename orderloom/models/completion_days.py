"""Predict order completion time in days.

Duration is modelled with multiplicative effects for product type, craftsman and their interaction,
which are additive on a log scale. Effects are fitted sequentially, each as the mean residual of the
previous ones. They are stored as tables, so the model scales to any number of craftsmen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import COMPLETION_DAYS, date_literal
from orderloom.functions.rows import exprs
from orderloom.mart.orders import with_products
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.skew import materialize_if_large
from orderloom.storage.scratch import materialize

EFFECTS = {
    "type_effect": ["category"],
    "craftsman_effect": ["craftsman_id"],
    "speciality_effect": ["craftsman_id", "category"],
}
# Shrink each effect towards zero by adding this many pseudo-observations with a zero residual.
PRIOR_ORDERS = 2


def predict_days(facts: DataFrame, products: DataFrame, start: date) -> DataFrame:
    """Return actual and predicted days for orders placed on or after `start`, training on those completed earlier."""
    completed_orders = facts.filter(
        f"order_completion_date < {date_literal(start)} AND {COMPLETION_DAYS} >= 0"
    )
    # Decimal sums are independent of row order, which keeps training deterministic.
    aggregates = exprs(
        "count(*) AS orders", f"sum({_cast_to_decimal('ln(1 + days)')}) AS log_days"
    )
    group_totals = materialize(
        _select_order_features(completed_orders, products)
        .groupBy("craftsman_id", "category")
        .agg(*aggregates)
    )
    baseline = group_totals.selectExpr(
        _cast_to_decimal("sum(log_days) / sum(orders)")
    ).first()[0]
    orders_to_score = _select_order_features(
        facts.filter(f"order_created_date >= {date_literal(start)}"), products
    )
    if baseline is None:
        return orders_to_score.selectExpr(
            "order_id", "days AS actual_days", "CAST(NULL AS double) AS predicted_days"
        )

    lookups = []
    log_prediction = f"{baseline:f}BD"
    for name, key in EFFECTS.items():
        effect_expr = _cast_to_decimal(
            f"sum(log_days - orders * ({log_prediction})) / (sum(orders) + {PRIOR_ORDERS})"
        )
        residuals = look_up(
            group_totals, *lookups, spread_by=["craftsman_id", "category"]
        )
        lookups.append(
            Lookup(
                materialize_if_large(
                    residuals.groupBy(*key).agg(F.expr(f"{effect_expr} AS {name}"))
                ),
                key,
                "left",
            )
        )
        log_prediction += f" + coalesce({name}, 0)"
    return look_up(
        orders_to_score, *lookups, spread_by=["order_id"], compute_once=True
    ).selectExpr(
        "order_id",
        "days AS actual_days",
        f"greatest(expm1({log_prediction}), 0D) AS predicted_days",
    )


def _select_order_features(facts: DataFrame, products: DataFrame) -> DataFrame:
    category_expr = "coalesce(lower(trim(product_type)), '') AS category"
    orders = with_products(facts, products, "left")
    return orders.selectExpr(
        "order_id", "craftsman_id", category_expr, f"{COMPLETION_DAYS} AS days"
    )


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS decimal(18, 6))"
