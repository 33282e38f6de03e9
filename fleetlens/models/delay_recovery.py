"""Predict whether a delayed vehicle gets back on schedule."""

from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, log1p

from fleetlens.models.examples import SEGMENT_KEYS
from fleetlens.sources import storage

# Segments are hashed into this many features, so the model size is independent of the network size.
HASHED_FEATURES = 2**15


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    input_columns = {
        "_delay": col("delay"),
        "_log_delay": log1p("delay"),
        "_stretch": format_string("%s>%s", *SEGMENT_KEYS),
        "_terminus": format_string("%s", "finalstopid"),
    }
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(input_columns), outputCol="features"
    )
    return hasher.transform(df.withColumns(input_columns))


class DelayRecovery:
    """A logistic regression on the vehicle's current delay and route segment."""

    def __init__(self, regression: LogisticRegressionModel) -> None:
        self.regression = regression

    @classmethod
    def fit(
        cls, examples: DataFrame, penalty: float = 1e-3, max_iterations: int = 25
    ) -> Self:
        """Fit on ``recovery_examples``.

        Examples with identical features and label are aggregated into one weighted row, so the optimiser
        iterates over a table that scales with the network rather than the history. A prior of one
        pseudo-observation per class keeps the odds finite when the history has only one class or is empty.
        """
        weighted_examples = examples.groupBy(
            *SEGMENT_KEYS, "delay", col("recovered").cast("double").alias("label")
        ).count()
        labels = examples.sparkSession.range(2, numPartitions=1)
        prior = labels.selectExpr("1d AS delay", "double(id) AS label", "1L AS count")
        training = storage.materialize(
            weighted_examples.unionByName(prior, allowMissingColumns=True)
        )
        regression = LogisticRegression(
            weightCol="count", regParam=penalty, maxIter=max_iterations
        )
        return cls(regression.fit(_with_features(training, HASHED_FEATURES)))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(LogisticRegressionModel.read().session(spark).load(path))

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add the ``probability`` of recovery to delayed reports. Supports batch and streaming DataFrames."""
        scored = self.regression.transform(
            _with_features(reports, self.regression.numFeatures)
        )
        return scored.select(
            *reports.columns, vector_to_array("probability")[1].alias("probability")
        )
