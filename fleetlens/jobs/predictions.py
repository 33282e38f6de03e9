"""Jobs for model training, backtesting and scoring."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.models import examples
from fleetlens.models.delay_forecast import DelayForecast
from fleetlens.models.delay_recovery import DelayRecovery
from fleetlens.models.final_stop_eta import FinalStopEta
from fleetlens.operators.filters import drop_null_rows
from fleetlens.sources.tables import stream_table
from fleetlens.streaming.runtime import (
    Checkpoint,
    Flow,
    Sink,
    Streams,
    Until,
    run_resumable_stream,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictor:
    """A model class with its training example builder, scoring filter and prediction column name."""

    model: type[DelayForecast | FinalStopEta | DelayRecovery]
    examples: Callable[[DataFrame], DataFrame]
    applies_to: Callable[[], Column]
    prediction: str


PREDICTORS = {
    "delay_forecast": Predictor(
        DelayForecast,
        examples.future_delay_examples,
        examples.has_plausible_delay,
        "predicted_delay",
    ),
    "final_stop_eta": Predictor(
        FinalStopEta,
        examples.final_stop_examples,
        examples.is_under_way,
        "predicted_ms",
    ),
    "delay_recovery": Predictor(
        DelayRecovery,
        examples.recovery_examples,
        examples.is_running_late,
        "probability",
    ),
}


def train_model(model_name: str, reports: DataFrame, model_dir: str) -> None:
    """Train one of the :data:`PREDICTORS` on unfiltered reports and save it to a new directory."""
    predictor = PREDICTORS[model_name]
    predictor.model.fit(predictor.examples(reports)).save(model_dir)
    _log.info("saved the model %s to %s", model_name, model_dir)


def score_reports(model_name: str, reports: DataFrame, model_dir: str) -> DataFrame:
    """Return ``id``, ``lastupdate`` and a saved model's prediction for each eligible report (batch or streaming)."""
    predictor = PREDICTORS[model_name]
    model = predictor.model.load(reports.sparkSession, model_dir)
    scored = model.predict(
        drop_null_rows(reports, "id", "lastupdate").filter(predictor.applies_to())
    )
    return scored.select("id", "lastupdate", predictor.prediction)


def backtest(
    model_name: str, reports: DataFrame, model_dir: str, train_until_ms: int
) -> DataFrame:
    """Train on reports before ``train_until_ms``, then score labelled examples at or after that cutoff.

    The saved model is reloaded for scoring so that the results reflect production behaviour.
    """
    predictor = PREDICTORS[model_name]
    train_filter = col("lastupdate") < train_until_ms
    train_model(model_name, reports.filter(train_filter), model_dir)
    test_examples = predictor.examples(reports.filter(~train_filter))
    return predictor.model.load(reports.sparkSession, model_dir).predict(test_examples)


def keep_predictions(
    spark: SparkSession,
    model_name: str,
    tables_dir: str,
    model_dir: str,
    output_dir: str,
    until: Until = Until.STOPPED,
) -> Streams:
    """Stream position report predictions to ``<output_dir>/<model_name>``, resuming from any existing checkpoint."""
    scored = score_reports(
        model_name, stream_table(spark, tables_dir, "position_reports"), model_dir
    )
    checkpoint = Checkpoint(spark, f"{output_dir}/_checkpoints/{model_name}")
    return run_resumable_stream(
        Flow(scored), Sink(f"{output_dir}/{model_name}"), checkpoint, until
    )


def read_predictions(
    spark: SparkSession, model_name: str, output_dir: str
) -> DataFrame:
    """Read the predictions written so far by :func:`keep_predictions`."""
    schema = f"id string, lastupdate bigint, {PREDICTORS[model_name].prediction} double"
    return spark.read.schema(schema).parquet(f"{output_dir}/{model_name}")
