"""K-means clustering of stops by delay distribution."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit, var_pop

from fleetlens.operators.filters import active_vehicles
from fleetlens.sources.storage import materialize

# Feature columns and their delay predicates (in minutes), ordered by increasing severity.
DELAY_BANDS = {
    "share_on_time": "delay <= 0",
    "share_slight": "delay > 0 AND delay <= 2",
    "share_late": "delay > 2 AND delay <= 5",
    "share_severe": "delay > 5",
}

_MAX_KMEANS_RUNS = 12


def stop_delay_profiles(reports: DataFrame) -> DataFrame:
    """Return each stop's report count and the fraction of its reports in each delay band."""
    shares = (
        expr(f"count_if({predicate}) / count(*) AS {name}")
        for name, predicate in DELAY_BANDS.items()
    )
    return (
        active_vehicles(reports, "laststopid", "delay")
        .groupBy(col("laststopid").alias("stopid"))
        .agg(count("*").alias("reports"), *shares)
    )


def stop_delay_clusters(reports: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each stop's delay profile with a k-means ``cluster`` label, to identify chronically late stops.

    Stops are weighted equally regardless of report volume. Cluster labels are ordered from most to
    least punctual.
    """
    profiles = materialize(stop_delay_profiles(reports))
    sum_of_squares_expr = sum(var_pop(share) for share in DELAY_BANDS) * count("*")
    distinct_count, total_sum_of_squares = profiles.agg(
        count_distinct(*DELAY_BANDS), sum_of_squares_expr
    ).first()
    if distinct_count < 2:
        return profiles.withColumn("cluster", lit(0))
    features = profiles.withColumn("features", array_to_vector(array(*DELAY_BANDS)))
    model = _fit_kmeans_with_restarts(
        features,
        min(num_clusters, distinct_count),
        good_enough=total_sum_of_squares / 2,
    )
    centroid_severities = np.array(model.clusterCenters()) @ np.arange(len(DELAY_BANDS))
    labels = lit(centroid_severities.argsort().argsort().tolist())
    return model.transform(features).select(
        *profiles.columns, labels[col("prediction")].alias("cluster")
    )


def _fit_kmeans_with_restarts(
    features: DataFrame, num_clusters: int, good_enough: float
) -> KMeansModel:
    """Fit k-means with multiple seeds to avoid poor local minima and return the best model.

    Stops early once no cluster is empty and the training cost is at most ``good_enough``.
    """

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        models.append(KMeans(k=num_clusters, seed=seed).fit(features))
        if evaluate_model(models[-1]) <= (0, good_enough):
            break
    return min(models, key=evaluate_model)
