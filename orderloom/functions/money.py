"""Monetary expressions. Amounts are always decimals; casting to a smaller scale rounds half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DecimalType

from orderloom.schemas import PRICE, TOTAL

# Marketplace commission, as a fraction of each order's price.
PLATFORM_SHARE = Decimal("0.1")

# This aggregate avoids `avg`, which rounds to six decimal places first and can push a large group's mean across a half-cent boundary.
MEAN_PRICE = f"CAST(try_divide(sum(product_price), count(product_price)) AS {PRICE.simpleString()})"


def sum_or_zero(
    amount_expr: str = "product_price", data_type: DecimalType = TOTAL
) -> str:
    """Build an aggregate that sums non-null amounts, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount_expr}), 0) AS {data_type.simpleString()})"


def platform_earnings(total_expr: str, data_type: DecimalType = TOTAL) -> str:
    return f"CAST({total_expr} * {PLATFORM_SHARE}BD AS {data_type.simpleString()})"
