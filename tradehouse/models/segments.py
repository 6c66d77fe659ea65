"""RFM (recency, frequency, monetary value) segmentation of buyers."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tradehouse.functions.money import money_sum
from tradehouse.session import materialize, run_concurrently

RFM_FEATURES = ("days_since_last", "order_count", "order_total_amount")


def segment_buyers(
    events: DataFrame, anchor: date, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Cluster buyers as of ``anchor`` with k-means, keeping the best of ``num_runs`` models."""
    buyers = materialize(
        events.where(F.col("dt") <= anchor)
        .groupBy("user_id")
        .agg(
            datediff(lit(anchor), F.max("dt")).alias("days_since_last"),
            count_distinct("order_id").alias("order_count"),
            money_sum("split_total_amount").alias("order_total_amount"),
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    features_df = buyers.withColumn("features", _standardised_features(buyers))

    def fit_model(seed: int) -> KMeansModel:
        # One initialisation step per segment finds enough centroids even with few distinct points.
        params = {
            "k": num_segments,
            "initSteps": num_segments,
            "maxIter": 50,
            "tol": 0.02,
        }
        return KMeans(predictionCol="segment", seed=seed, **params).fit(features_df)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - non_empty_clusters, model.summary.trainingCost

    models = run_concurrently(
        events.sparkSession, *(partial(fit_model, seed) for seed in range(num_runs))
    )
    return min(models, key=evaluate_model).transform(features_df).drop("features")


def _standardised_features(buyers: DataFrame) -> Column:
    """Return a vector of z-scores of the log-transformed features; constant features become 0."""
    log_features = [log1p(greatest(F.col(feature), lit(0))) for feature in RFM_FEATURES]
    stats = buyers.agg(
        *(array(F.mean(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev > 0 else lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return array_to_vector(array(*scaled))
