"""Batch and streaming analytics for public-transit vehicle telemetry, on Apache Spark."""

from fleetlens.jobs.ingest import apply_deliveries, keep_active_reports
from fleetlens.jobs.predictions import keep_predictions, score_reports, train_model
from fleetlens.jobs.tasks import run_all_tasks, run_task, task_results
from fleetlens.operators.filters import Box
from fleetlens.streaming.runtime import Until

__all__ = [
    "Box",
    "Until",
    "apply_deliveries",
    "keep_active_reports",
    "keep_predictions",
    "run_all_tasks",
    "run_task",
    "score_reports",
    "task_results",
    "train_model",
]
