"""End-to-end plans that run the five core tasks on stored messages.

Each plan replays ``feed_messages`` into a message folder, runs the task through
:func:`fleetlens.jobs.run_task`, dropping malformed messages, and returns the task's output.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.tasks import ALL_TASKS, run_task, task_results
from fleetlens.plans.settings import CITY_CENTRE
from fleetlens.sources import storage
from fleetlens.sources.archive import replay_messages
from fleetlens.sources.feed import message_time
from fleetlens.sources.tables import read_table
from fleetlens.streaming.backlog import replay_in_chunks
from fleetlens.streaming.runtime import Until

# Per-task SQL expressions for the summary columns: vehicle ID, timestamp and two result values.
_SUMMARY_COLUMNS = {
    1: ("id", "lastupdate", "lat", "lng"),
    2: ("id", "lastupdate", "laststopid", "finalstopid"),
    3: ("id", "lastupdate", "previous_delay", "current_delay"),
    4: (
        "NULL",
        "unix_millis(timestamp(window_start || 'Z'))",
        "min_delay",
        "max_delay",
    ),
    5: ("id", "datetime_to", "min_interval", "max_interval"),
}


def _run_and_read_results(
    spark: SparkSession, tables_dir: str, task: int, mode: str
) -> DataFrame:
    output_dir = storage.create_session_folder(spark, f"task{task}-{mode}")
    messages = read_table(spark, tables_dir, "feed_messages").select("message")
    with storage.scratch_folder(spark, "messages") as data_dir:
        run = partial(
            run_task,
            spark,
            task,
            data_dir,
            output_dir,
            mode,
            CITY_CENTRE,
            on_error="drop",
        )
        # Streaming task 3 buffers reports until their window closes. Chunking avoids buffering the whole backlog.
        if mode == "stream" and task in (3, ALL_TASKS):
            for until in replay_in_chunks(messages, message_time(), data_dir, "text"):
                run(until=until)
        else:
            replay_messages(messages, data_dir)
            run(until=Until.DRAINED)
    return (
        _union_task_summaries(spark, output_dir)
        if task == ALL_TASKS
        else task_results(spark, task, output_dir)
    )


def _union_task_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (
            task_results(spark, task, output_dir).selectExpr(
                f"{task} AS task",
                f"string({id_expr}) AS id",
                f"{time_expr} AS time_ms",
                f"double({value_a_expr}) AS value_a",
                f"double({value_b_expr}) AS value_b",
            )
            for task, (
                id_expr,
                time_expr,
                value_a_expr,
                value_b_expr,
            ) in _SUMMARY_COLUMNS.items()
        ),
    )


def area_positions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 1 in batch mode: reports from active vehicles in the city centre."""
    return _run_and_read_results(spark, tables_dir, 1, "batch")


def final_stop_trolleybuses_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 2 in batch mode: reports from trolleybuses at their final stop."""
    return _run_and_read_results(spark, tables_dir, 2, "batch")


def delay_improvements_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 3 in batch mode: delay reductions, ranked largest first in each 10 s window."""
    return _run_and_read_results(spark, tables_dir, 3, "batch")


def delay_extremes_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 4 in batch mode: min and max delay over a 3-minute window sliding every 10 s."""
    return _run_and_read_results(spark, tables_dir, 4, "batch")


def gap_extremes_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 5 in batch mode: min and max reporting interval over each vehicle's last 10 reports."""
    return _run_and_read_results(spark, tables_dir, 5, "batch")


def all_tasks_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all five tasks together in batch mode: one row per result, with task, vehicle, time and two values."""
    return _run_and_read_results(spark, tables_dir, ALL_TASKS, "batch")


def area_positions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 1 in streaming mode: reports from active vehicles in the city centre."""
    return _run_and_read_results(spark, tables_dir, 1, "stream")


def final_stop_trolleybuses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 2 in streaming mode: reports from trolleybuses at their final stop."""
    return _run_and_read_results(spark, tables_dir, 2, "stream")


def delay_improvements_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 3 in streaming mode: delay reductions, ranked largest first in each 10 s window."""
    return _run_and_read_results(spark, tables_dir, 3, "stream")


def delay_extremes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 4 in streaming mode: min and max delay over a 3-minute window sliding every 10 s."""
    return _run_and_read_results(spark, tables_dir, 4, "stream")


def gap_extremes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run task 5 in streaming mode: min and max reporting interval over each vehicle's last 10 reports."""
    return _run_and_read_results(spark, tables_dir, 5, "stream")


def all_tasks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all five tasks together in streaming mode: one row per result, with task, vehicle, time and two values."""
    return _run_and_read_results(spark, tables_dir, ALL_TASKS, "stream")
