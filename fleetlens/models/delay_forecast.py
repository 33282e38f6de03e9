"""Predict a vehicle's delay a few minutes ahead."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, grouping_id

from fleetlens.models.lookup import LookupModel
from fleetlens.operators.filters import drop_null_rows


class DelayForecast(LookupModel):
    """A ridge regression of the change in delay on the current delay, fitted per network segment.

    Far from the terminus, delay grows by what the next segment usually adds, which is the intercept.
    Near it, the layover absorbs part of the delay, giving a negative slope. Both are computed from five
    sufficient statistics per segment, so training is one aggregation regardless of the number of examples.
    """

    KEYS = ("finalstopid", "laststopid")
    DEFAULTS = {"intercept": 0.0, "slope": 0.0}

    @classmethod
    def fit(
        cls, examples: DataFrame, penalty: float = 5.0, min_examples: int = 10
    ) -> Self:
        """Fit on ``future_delay_examples``. The L2 ``penalty`` shrinks segments with few examples towards no change."""
        sums = (
            drop_null_rows(examples, *cls.KEYS)
            .selectExpr(*cls.KEYS, "delay AS x", "actual_delay - delay AS y")
            .rollup(*cls.KEYS)
            .agg(
                (len(cls.KEYS) - bit_count(grouping_id())).alias("level"),
                (count("*") + penalty).alias("n"),
                (F.sum(col("x") * col("x")) + penalty).alias("xx"),
                F.sum(col("x") * col("y")).alias("xy"),
                F.sum("x").alias("x"),
                F.sum("y").alias("y"),
            )
            .filter(col("n") >= min_examples + penalty)
        )
        return cls(
            sums.selectExpr(
                "*",
                "(xx * y - x * xy) / (n * xx - x * x) AS intercept",
                "(n * xy - x * y) / (n * xx - x * x) AS slope",
            )
        )

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add ``predicted_delay`` to reports that have a delay value."""
        predicted = expr("delay + intercept + slope * delay")
        return self.with_parameters(reports).select(
            *reports.columns, predicted.alias("predicted_delay")
        )
