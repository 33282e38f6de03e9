"""Helpers for capturing Spark event logs and extracting metrics from them."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with Spark events on exit. Logs to ``folder``, which must not exist yet."""
    folder.mkdir()
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_text().splitlines()))


def task_metrics(events: list[dict]) -> list[dict]:
    """Return the metrics for each task."""
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def peak_writer_memory(events: list[dict]) -> int:
    """Return the highest peak execution memory, in bytes, among tasks that wrote output."""
    writer_tasks = (
        task
        for task in task_metrics(events)
        if task["Output Metrics"]["Records Written"]
    )
    return max(task["Peak Execution Memory"] for task in writer_tasks)


def state_updates(events: list[dict]) -> list[int]:
    """Return the number of state rows updated by each stateful operator in each micro-batch."""
    batches = (event["progress"] for event in events if "progress" in event)
    return [
        operator["numRowsUpdated"]
        for batch in batches
        for operator in batch["stateOperators"]
    ]
