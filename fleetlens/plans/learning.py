"""Machine learning queries over the stored reports.

The predictive plans train on reports before ``train_until_ms``, save the model, and use the saved
model to score examples from that time onward. The model is written to ``model_dir`` if given,
otherwise to a new directory under ``spark.checkpoint.dir`` whose path is logged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.jobs import predictions
from fleetlens.models import route_matching, route_shapes, stop_clusters, unit_health
from fleetlens.sources import storage
from fleetlens.sources.tables import read_reports, read_table
from fleetlens.streaming.runtime import Until

# 2025-03-13 04:00 UTC, the start of the last service day in the history.
TRAIN_UNTIL_MS = 1_741_838_400_000


def _backtest(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    model_dir: str | None,
    until_ms: int,
) -> DataFrame:
    model_dir = model_dir or storage.work_folder(spark, name)
    return predictions.backtest(
        name, read_reports(spark, tables_dir), model_dir, until_ms
    )


def delay_forecast(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    train_until_ms: int = TRAIN_UNTIL_MS,
) -> DataFrame:
    """Return each vehicle's predicted and actual delay at a five-minute horizon."""
    scored = _backtest(spark, tables_dir, "delay_forecast", model_dir, train_until_ms)
    return scored.select("id", "lastupdate", "delay", "actual_delay", "predicted_delay")


def final_stop_eta(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    train_until_ms: int = TRAIN_UNTIL_MS,
) -> DataFrame:
    """Return the predicted and actual time to the final stop for each vehicle en route."""
    scored = _backtest(spark, tables_dir, "final_stop_eta", model_dir, train_until_ms)
    return scored.select("id", "lastupdate", "actual_ms", "predicted_ms")


def final_stop_eta_stream(
    spark: SparkSession, tables_dir: str, train_until_ms: int = TRAIN_UNTIL_MS
) -> DataFrame:
    """Score the report stream with a saved model to predict final-stop ETAs for passenger displays.

    ``in_training`` flags reports from the training period, whose predictions overstate the model's accuracy.
    """
    name = "final_stop_eta"
    output_dir = storage.create_session_folder(spark, "live-eta")
    training_reports = read_reports(spark, tables_dir).filter(
        col("lastupdate") < train_until_ms
    )
    predictions.train_model(name, training_reports, f"{output_dir}/model")
    predictions.keep_predictions(
        spark, name, tables_dir, f"{output_dir}/model", output_dir, Until.CAUGHT_UP
    )
    scored = predictions.read_predictions(spark, name, output_dir)
    return scored.withColumn("in_training", col("lastupdate") < train_until_ms)


def delay_recovery_classifier(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    train_until_ms: int = TRAIN_UNTIL_MS,
) -> DataFrame:
    """Return the probability that each delayed vehicle is back on time within ten minutes, and the actual outcome."""
    scored = _backtest(spark, tables_dir, "delay_recovery", model_dir, train_until_ms)
    return scored.select("id", "lastupdate", "recovered", "probability")


def stop_delay_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group stops into four clusters by delay distribution, from 0 (punctual) to 3 (chronically late)."""
    return stop_clusters.stop_delay_clusters(read_reports(spark, tables_dir))


def faulty_unit_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank on-board units for repair by reporting gaps, clock errors, duplicates, position jumps and flooding."""
    return unit_health.rank_units_against_fleet(read_reports(spark, tables_dir))


def match_tracks_to_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-match each position to a route and compute the vehicle's distance along it."""
    route_stops = read_table(spark, tables_dir, "route_stops")
    stops = read_table(spark, tables_dir, "stops")
    return route_matching.match_tracks_to_routes(
        read_reports(spark, tables_dir), route_stops, stops
    )


def learn_route_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each route's geometry and stop locations from the reports."""
    route_stops = read_table(spark, tables_dir, "route_stops")
    return route_shapes.learn_route_shapes(read_reports(spark, tables_dir), route_stops)
