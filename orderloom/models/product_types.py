"""Predict product types from names and descriptions, since the mart excludes months with no product type."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

# Number of feature hashing buckets per type. Bounds the model size regardless of vocabulary size.
WORD_BUCKETS = 2**16
# Most buckets are empty for most types, so the default smoothing of 1 would outweigh the observed counts.
SMOOTHING = 0.01


def predict_types(training_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_type` using a naive Bayes text classifier. It is null if there is no training data."""
    indexer = StringIndexer(
        inputCol="product_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    if not indexer.labels:
        return products.selectExpr("*", "CAST(NULL AS string) AS predicted_type")
    classifier = NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol="")
    model = classifier.fit(indexer.transform(_with_features(training_df)))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return decoder.transform(model.transform(_with_features(products))).selectExpr(
        *products.columns, "predicted_type"
    )


def _with_features(products: DataFrame) -> DataFrame:
    """Add hashed token features, deduplicated per column so a repetitive description cannot outweigh the name."""

    def distinct_tokens(column: str) -> str:
        return rf"array_distinct(regexp_extract_all(lower(coalesce({column}, '')), r'\p{{L}}+', 0))"

    tokenized = products.selectExpr(
        "*",
        f"concat({distinct_tokens('product_name')}, {distinct_tokens('product_description')}) AS words",
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
    ).transform(tokenized)
