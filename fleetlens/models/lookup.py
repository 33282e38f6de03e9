"""Models whose parameters are stored in a lookup table, one row per network location."""

from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from fleetlens.operators.joins import lookup_join
from fleetlens.sources import storage


class LookupModel:
    """A hierarchical parameter table where each report uses the most specific level available.

    A row at ``level`` k applies to reports that match it on the first k ``KEYS``. Level 0 is the
    single fleet-wide row; an untrained model has none and falls back to ``DEFAULTS``.
    """

    KEYS: ClassVar[Sequence[str]]
    DEFAULTS: ClassVar[dict[str, float]]

    def __init__(self, parameters: DataFrame) -> None:
        self.parameters = parameters.select("level", *self.KEYS, *self.DEFAULTS)

    def save(self, path: str) -> None:
        """Save the parameters as a Parquet table in a new directory."""
        storage.publish(
            self.parameters.sparkSession, path, self.parameters.write.parquet
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def with_parameters(self, reports: DataFrame) -> DataFrame:
        """Add each report's parameters, which are never null. Supports batch and streaming DataFrames."""
        fleet_parameters = (
            F.max(when(col("level") == 0, col(name))).alias(name)
            for name in self.DEFAULTS
        )
        summary = self.parameters.agg(
            count("*").alias("rows"), *fleet_parameters
        ).first()
        level_columns = {
            level: f"_level_{level}" for level in range(len(self.KEYS), 0, -1)
        }
        for level, column in level_columns.items():
            join_keys = list(self.KEYS[:level])
            lookup = self.parameters.filter(col("level") == level).select(
                *join_keys, struct(*self.DEFAULTS).alias(column)
            )
            reports = lookup_join(reports, lookup, join_keys, "left", summary["rows"])
        most_specific = coalesce(*level_columns.values())
        parameter_columns = {
            name: coalesce(most_specific[name], lit(summary[name]), lit(default))
            for name, default in self.DEFAULTS.items()
        }
        return reports.withColumns(parameter_columns).drop(*level_columns.values())
