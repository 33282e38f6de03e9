"""Predict the remaining travel time to a vehicle's final stop."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id

from fleetlens.models.lookup import LookupModel
from fleetlens.operators.quantiles import with_cumulative_counts, quantile


class FinalStopEta(LookupModel):
    """An ETA model based on the median remaining time from each stop of each route.

    The median minimises the absolute error and is robust to aborted trips. A route unseen in training
    falls back to other routes between the same stops, then to routes with the same final stop.
    """

    KEYS = ("finalstopid", "laststopid", "routeid")
    DEFAULTS = {"predicted_ms": 0.0}

    @classmethod
    def fit(cls, examples: DataFrame, min_examples: int = 3) -> Self:
        """Fit on ``final_stop_examples``. Times are rounded to the second to bound the size of each histogram."""
        group_keys = ("level", *cls.KEYS)
        histogram = (
            examples.withColumn("remaining_ms", F.round("actual_ms", -3))
            .rollup("remaining_ms", *cls.KEYS)
            .agg(
                (len(cls.KEYS) - bit_count(grouping_id())).alias("level"),
                count("*").alias("frequency"),
            )
            .filter("level >= 0")
        )
        median = quantile("remaining_ms", 50).cast("double")
        medians = (
            with_cumulative_counts(histogram, group_keys, "remaining_ms")
            .groupBy(*group_keys)
            .agg(median.alias("predicted_ms"), F.sum("frequency").alias("examples"))
        )
        return cls(medians.filter(col("examples") >= min_examples))

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` to reports."""
        return self.with_parameters(reports).select(*reports.columns, "predicted_ms")
