"""Craftsman reports: product price history and open order aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from orderloom.functions.dates import date_literal
from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs
from orderloom.functions.status import NORMALIZED_STATUS, IS_OPEN
from orderloom.mart.orders import with_products
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.numbering import add_row_number_by_key
from orderloom.operators.skew import materialize_if_large
from orderloom.storage.scratch import materialize
from orderloom.warehouse.dimensions import PRODUCT

# The product dimension has one row per price; these columns identify an article across prices.
ARTICLE_KEY = ("product_name", "product_description")


def build_price_history(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the price versions of each article ordered at multiple prices, with sales per version."""
    dated_orders = facts.filter("order_created_date IS NOT NULL")
    sales = dated_orders.groupBy("product_id").agg(
        *exprs(
            "count(*) AS orders",
            "min(order_created_date) AS first",
            "max(order_created_date) AS last",
        )
    )
    prices = (
        sales.join(products.filter(PRODUCT.has_key), "product_id")
        .groupBy(*PRODUCT.key)
        .agg(
            *exprs(
                "sum(orders) AS order_count",
                "min(first) AS first_date",
                "max(last) AS last_date",
            )
        )
    )
    # The number of prices per article is unbounded, so get the previous price with a self-join instead of a window.
    versions = materialize(
        add_row_number_by_key(
            materialize_if_large(prices),
            ARTICLE_KEY,
            ["first_date", "product_price"],
            "version",
        )
    )
    repriced_articles = versions.filter("version = 2").select(*ARTICLE_KEY)
    previous_prices = versions.selectExpr(
        *ARTICLE_KEY, "version + 1 AS version", "product_price AS price_before"
    )
    return look_up(
        versions,
        Lookup(repriced_articles, ARTICLE_KEY, "left_semi", PRODUCT.optional_key),
        Lookup(
            previous_prices, [*ARTICLE_KEY, "version"], "left", PRODUCT.optional_key
        ),
        spread_by=["version"],
    ).selectExpr(
        *PRODUCT.key,
        "int(version) AS version",
        "order_count",
        "first_date",
        "last_date",
        "product_price - price_before AS price_change",
    )


def open_order_aging(
    facts: DataFrame, products: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate the count, age and value of open orders per craftsman and status, as of `report_date`."""
    report_date_expr = date_literal(report_date)
    age_expr = f"datediff({report_date_expr}, order_created_date)"
    open_orders = with_products(
        facts.filter(f"{IS_OPEN} AND order_created_date <= {report_date_expr}"),
        products,
        "left",
    )
    return open_orders.groupBy(
        *exprs("craftsman_id", f"{NORMALIZED_STATUS} AS order_status")
    ).agg(
        *exprs(
            "count(*) AS open_orders",
            f"count_if({age_expr} > 30) AS older_than_30_days",
            f"max({age_expr}) AS oldest_days",
            f"{sum_or_zero()} AS open_amount",
        )
    )
