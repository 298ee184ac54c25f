"""Probability estimation for binary outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

# Feature hashing bounds the model size regardless of the cardinality of string columns.
_NUM_HASH_FEATURES = 1 << 10


def fit_and_score(
    train_df: DataFrame,
    inference_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit logistic regression on ``train_df`` and add the positive-class probability to ``inference_df`` as ``score``.

    Numeric features are treated as continuous, strings as categorical, and nulls as missing. If the
    training data does not contain both classes, every row gets the Laplace-smoothed positive rate.
    """
    total_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, total_count):
        return inference_df.withColumn(
            "score", lit((positive_count + 1) / (total_count + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    hashed_train_df = hasher.transform(train_df).select(
        "features", col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(hashed_train_df)
    scored_df = model.transform(hasher.transform(inference_df))
    return scored_df.select(
        *inference_df.columns, vector_to_array("probability")[1].alias("score")
    )
