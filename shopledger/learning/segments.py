"""Customer segmentation with k-means on RFM features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from shopledger.model import LAST_DAY
from shopledger.scratch import materialize
from shopledger.session import run_concurrently
from shopledger.sources.shop import Shop

_RFM_FEATURES = ("recency_days", "order_count", "spend")
_NUM_RESTARTS = 3


def customer_clusters(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    *,
    as_of: str = LAST_DAY,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers into ``segments`` groups by recency, frequency and spend.

    The features are log-transformed and standardised. K-means is fitted with several seeds,
    and the model with the lowest training cost is used.
    """
    buyers = materialize(
        Shop(spark, source_dir, store_dir).sales().buyer_figures(as_of)
    )
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_FEATURES
    ]
    stats = buyers.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment", lit(0))
    scaled = [
        (feature - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    estimators = (
        KMeans(k=segments, seed=seed, tol=1e-2, maxIter=50, predictionCol="segment")
        for seed in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        spark, (partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
