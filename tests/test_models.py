"""Test that the models beat naive baselines on held-out data, with no data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.defaults import FORECAST_START
from orderloom.models import queries
from orderloom.models.completion_days import predict_days
from orderloom.models.repeat_purchases import score_customers
from orderloom.schemas import D_PRODUCT, F_ORDER
from orderloom.sources.tables import read_tables
from orderloom.statements import statement
from tests.comparing import assert_matches_sql, assert_rows, connect, collect_rows
from tests.marketplace import assign_order_ids, write_tables

FORECAST_START_SQL = f"DATE '{FORECAST_START}'"
PRODUCT_TYPES_SQL = "(SELECT product_type FROM d_product)"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir) -> str:
    return str(data_dir / request.param)


def query_scalar(folder: str, sql: str):
    ((value,),) = connect(folder).sql(sql).fetchall()
    return value


def test_product_type_model_beats_majority_class_baseline(spark, sample):
    test_pdf = (
        queries.product_type_predict(spark, sample).where("role = 'test'").toPandas()
    )
    majority_class = query_scalar(
        sample, "SELECT mode(product_type) FROM d_product WHERE product_id % 5 <> 0"
    )
    accuracy = (test_pdf.predicted_type == test_pdf.product_type).mean()
    assert accuracy >= (test_pdf.product_type == majority_class).mean() + 0.2


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    products = [
        {"product_id": 1, "product_name": "Clay mug", "product_type": "ceramics"},
        {"product_id": 2, "product_name": "Wool hat", "product_type": "Knitwear "},
        {
            "product_id": 3,
            "product_name": "wool HAT",
            "product_description": None,
            "product_type": None,
        },
        *(
            {
                "product_id": product_id,
                "product_name": "Clay mug",
                "product_type": "soap",
            }
            for product_id in (5, 10, 15)
        ),
    ]
    predictions_df = queries.product_type_predict(
        spark, write_tables(tmp_path, d_product=products)
    )
    assert_rows(
        predictions_df,
        "role predicted_type",
        ("missing", "Knitwear "),
        *[("test", "ceramics")] * 3,
    )


@pytest.mark.parametrize("known", [[], ["soap"]])
def test_product_type_model_handles_zero_or_one_training_row(spark, tmp_path, known):
    empty_text = {"product_name": None, "product_description": ""}
    products = [
        empty_text | {"product_id": 5},
        *(empty_text | {"product_type": label} for label in known),
    ]
    predictions_df = queries.product_type_predict(
        spark, write_tables(tmp_path, d_product=products)
    )
    assert_rows(
        predictions_df, "product_id predicted_type", (5, known[0] if known else None)
    )


def test_completion_days_model_beats_median_baseline(spark, sample):
    completed_pdf = (
        queries.completion_days_predict(spark, sample)
        .where("actual_days >= 0")
        .toPandas()
    )
    days_expr = "order_completion_date - order_created_date"
    training_filter = (
        f"order_completion_date < {FORECAST_START_SQL} AND {days_expr} >= 0"
    )
    median = query_scalar(
        sample, f"SELECT median({days_expr}) FROM f_order WHERE {training_filter}"
    )
    mae = (completed_pdf.predicted_days - completed_pdf.actual_days).abs().mean()
    assert mae <= 0.9 * (median - completed_pdf.actual_days).abs().mean()


def test_completion_days_model_has_no_target_leakage(spark, data_dir):
    facts_df, products_df = read_tables(
        spark, str(data_dir / "sf0.001"), F_ORDER, D_PRODUCT
    )
    masks = {
        column: F.expr(
            f"if(order_created_date >= {FORECAST_START_SQL}, NULL, {column})"
        )
        for column in ("order_completion_date", "order_status", "load_dttm")
    }
    full_df, masked_df = (
        predict_days(df, products_df, FORECAST_START)
        for df in (facts_df, facts_df.withColumns(masks))
    )
    assert collect_rows(full_df, "order_id", "predicted_days") == collect_rows(
        masked_df, "order_id", "predicted_days"
    )


def test_repeat_purchase_model_meets_minimum_auc(spark, sample):
    scores_pdf = queries.repeat_purchase_predict(spark, sample).toPandas()
    num_positive = scores_pdf.ordered_again.sum()
    num_negative = (~scores_pdf.ordered_again).sum()
    mann_whitney_u = (
        scores_pdf.score.rank()[scores_pdf.ordered_again].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert mann_whitney_u / (num_positive * num_negative) >= 0.75


def test_future_orders_do_not_leak_into_repeat_purchase_scores(spark, data_dir):
    (facts_df,) = read_tables(spark, str(data_dir / "sf0.001"), F_ORDER)
    past_facts_df = facts_df.where(
        f"order_created_date < {FORECAST_START_SQL}"
    ).repartition(3)
    full_scores_df, past_scores_df = (
        score_customers(df, FORECAST_START) for df in (facts_df, past_facts_df)
    )
    assert collect_rows(full_scores_df, "customer_id", "score") == collect_rows(
        past_scores_df, "customer_id", "score"
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    customers_pdf = queries.customer_segments(spark, sample).toPandas()
    spent = customers_pdf.total_spent.astype(float).clip(lower=0)
    features = np.column_stack(
        [
            customers_pdf.recency_days,
            np.log1p(customers_pdf.count_order),
            np.log1p(spent),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))

    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert ((features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


@pytest.mark.parametrize("days", [[1], [1, 1], [1, 1, 2]])
def test_one_segment_per_distinct_profile_when_fewer_profiles_than_segments(
    spark, tmp_path, days
):
    customers = [
        {"customer_id": i, "order_created_date": date(2024, 1, day)}
        for i, day in enumerate(days)
    ]
    folder = write_tables(
        tmp_path,
        d_customer=customers,
        d_product=[{}],
        f_order=assign_order_ids(*customers),
    )
    assignments = collect_rows(
        queries.customer_segments(spark, folder), "recency_days", "segment"
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(days))
    )


@pytest.mark.parametrize(
    ("query", "subjects", "answer", "is_valid"),
    [
        (
            queries.product_type_predict,
            "products_to_classify",
            "predicted_type",
            f"IN {PRODUCT_TYPES_SQL}",
        ),
        (
            queries.completion_days_predict,
            "orders_to_forecast",
            "predicted_days",
            "BETWEEN 0 AND 10000",
        ),
        (
            queries.repeat_purchase_predict,
            "customers_to_score",
            "score",
            "BETWEEN 0 AND 1",
        ),
        (
            queries.customer_segments,
            "customers_to_segment",
            "segment",
            "BETWEEN 0 AND 4",
        ),
    ],
)
def test_model_returns_valid_prediction_for_every_input_row(
    spark, folder, query, subjects, answer, is_valid
):
    connection = assert_matches_sql(
        query(spark, folder), statement(subjects), folder, unstated=[answer]
    )
    assert (
        connection.sql(
            f"SELECT * FROM result WHERE ({answer} {is_valid}) IS NOT true"
        ).fetchall()
        == []
    )
