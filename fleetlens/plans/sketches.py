"""Approximate queries. Those that persist daily sketches accept an output folder, which must not exist yet."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.analytics import sketches
from fleetlens.sources import storage
from fleetlens.sources.tables import read_reports


def _write_and_reload(sketches_df: DataFrame, summary_dir: str | None) -> DataFrame:
    if summary_dir is None:
        return storage.materialize(sketches_df)
    storage.publish(sketches_df.sparkSession, summary_dir, sketches_df.write.parquet)
    return sketches_df.sparkSession.read.parquet(summary_dir)


def approx_delay_quantiles(
    spark: SparkSession, tables_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate median and tail delay per line, daily and overall, from persisted daily sketches."""
    daily_sketches = sketches.daily_delay_sketches(read_reports(spark, tables_dir))
    return sketches.delay_quantiles(_write_and_reload(daily_sketches, summary_dir))


def approx_vehicles_per_stop(
    spark: SparkSession, tables_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct vehicle count per stop, daily and overall, from persisted daily sketches."""
    daily_sketches = sketches.daily_stop_sketches(read_reports(spark, tables_dir))
    return sketches.vehicles_per_stop(_write_and_reload(daily_sketches, summary_dir))


def approx_flooding_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the vehicles that sent at least 5% of an hour's reports."""
    return sketches.flooding_vehicles(read_reports(spark, tables_dir))
