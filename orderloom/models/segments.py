"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from orderloom.functions.dates import date_literal
from orderloom.functions.money import sum_or_zero
from orderloom.functions.rows import exprs
from orderloom.mart.orders import OrderTables, with_products
from orderloom.storage.scratch import materialize

# Log-transform order counts and spending so that a few outliers don't each get their own segment.
FEATURE_EXPRESSIONS = {
    "recency": "double(recency_days)",
    "frequency": "ln(1 + count_order)",
    "spending": "ln(1 + greatest(total_spent, 0))",
}
# k-means has converged once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.02


def segment_customers(
    tables: OrderTables, report_date: date, num_segments: int
) -> DataFrame:
    """Assign a zero-based k-means `segment` to each customer with an order on or before the report date."""
    next_day = date_literal(report_date + timedelta(days=1))
    aggregates = exprs(
        f"datediff({next_day}, max(order_created_date)) AS recency_days",
        "count(*) AS count_order",
        f"{sum_or_zero()} AS total_spent",
    )
    orders = with_products(
        tables.facts.filter(f"order_created_date < {next_day}"), tables.products
    )
    customer_ids = tables.customers.select("customer_id")
    customers = materialize(
        orders.groupBy("customer_id").agg(*aggregates).join(customer_ids, "customer_id")
    )

    feature_stats = customers.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in FEATURE_EXPRESSIONS.values())
    ).first()
    scaled_features = {
        name: f"({expr} - {mean}D) / {stddev}D AS {name}"
        for (name, expr), (mean, stddev) in zip(
            FEATURE_EXPRESSIONS.items(), feature_stats
        )
        if stddev
    }
    if not scaled_features:
        return customers.selectExpr("*", "0 AS segment")
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(
        customers.selectExpr("*", *scaled_features.values())
    )
    model = KMeans(
        k=num_segments,
        seed=1,
        maxIter=50,
        tol=CENTRE_TOLERANCE,
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).selectExpr(*customers.columns, "segment")
