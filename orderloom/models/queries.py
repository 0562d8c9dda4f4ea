"""Entry points that train and score each model on a folder of tables. Results include ground truth where known."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import FORECAST_START, REPORT_DATE
from orderloom.mart.orders import read_order_tables
from orderloom.models.completion_days import predict_days
from orderloom.models.product_types import predict_types
from orderloom.models.repeat_purchases import score_customers
from orderloom.models.segments import segment_customers
from orderloom.schemas import D_PRODUCT, F_ORDER
from orderloom.sources.tables import read_tables

# Hold out one in this many labelled products from training to measure accuracy.
HOLD_OUT_EVERY = 5


def product_type_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of unlabelled products (role `missing`) and holdout products (role `test`).

    The mart excludes months in which no order has a product type, so imputing types allows them to be included.
    """
    (products,) = read_tables(spark, folder, D_PRODUCT)
    is_training = f"product_type IS NOT NULL AND product_id % {HOLD_OUT_EVERY} <> 0"
    return predict_types(
        products.filter(is_training), products.filter(f"NOT ({is_training})")
    ).selectExpr(
        "product_id",
        "if(product_type IS NULL, 'missing', 'test') AS role",
        "product_type",
        "predicted_type",
    )


def completion_days_predict(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict days to completion for each order placed on or after the start date.

    The model is trained on orders completed before that date, using craftsman and product type. `actual_days` is
    included for evaluation.
    """
    return predict_days(*read_tables(spark, folder, F_ORDER, D_PRODUCT), start)


def repeat_purchase_predict(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the three months from the start date.

    The score uses only the frequency and recency of prior orders. `ordered_again` is included for evaluation.
    """
    return score_customers(*read_tables(spark, folder, F_ORDER), start)


def customer_segments(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM).

    Uses k-means so that loyal, new and lapsed customers can be targeted separately. Segment numbers are
    arbitrary labels.
    """
    return segment_customers(read_order_tables(spark, folder), report_date, segments)
