"""Streaming implementations of the stateful tasks 3, 4 and 5."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetlens.operators import cadence, delays
from fleetlens.operators.filters import delayed_vehicles, drop_null_rows
from fleetlens.operators.slices import shuffle_partitions
from fleetlens.operators.timeline import CONTENT_ORDER, newest_reports
from fleetlens.schema import (
    DELAY_CHANGE_SCHEMA,
    GAP_EXTREMES_SCHEMA,
    RANKED_IMPROVEMENT_SCHEMA,
    report_schema,
)
from fleetlens.streaming.event_time import (
    LATENESS_MS,
    SHIFTED_TIME_COL,
    event_window,
    window_bound,
    with_event_time,
)
from fleetlens.streaming.runtime import Flow, MicroBatchStep

_CHANGE_INPUT_COLUMNS = ("id", *CONTENT_ORDER)
_DUPLICATES_PER_CHUNK = 100_000


def _finalized_reports(
    reports: DataFrame, ticks: DataFrame | None, lateness_ms: int, window_ms: int
) -> DataFrame:
    """Emit each distinct report with its ``copies`` count once the watermark passes the end of its window.

    This orders micro-batches by event time, and also emits reports from vehicles that have stopped reporting.
    Reports that arrive after their window has closed are dropped.
    """
    return (
        with_event_time(drop_null_rows(reports, "id", "delay"), lateness_ms, ticks)
        .groupBy(event_window(window_ms), *_CHANGE_INPUT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .drop("window")
    )


def _last_reports(history: DataFrame, count: int) -> DataFrame:
    return newest_reports(history, count, CONTENT_ORDER).drop("recency")


def _zero_changes_for_duplicates(reports: DataFrame) -> DataFrame:
    """Generate a zero-change row for each duplicate report, spreading large counts across tasks to avoid skew."""
    return (
        reports.filter("copies > 1")
        .withColumn(
            "first", expr(f"explode(sequence(2L, copies, {_DUPLICATES_PER_CHUNK}))")
        )
        .repartition(shuffle_partitions(reports), *_CHANGE_INPUT_COLUMNS, "first")
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(first, least(copies, first + {_DUPLICATES_PER_CHUNK - 1})))"
            ),
        )
        .selectExpr(
            "id",
            "0d AS improvement",
            "delay AS previous_delay",
            "delay AS current_delay",
            "lastupdate",
        )
    )


def stream_delay_changes(
    reports: DataFrame,
    ticks: DataFrame | None = None,
    lateness_ms: int = LATENESS_MS,
    window_ms: int = delays.RANKING_WINDOW_MS,
) -> Flow:
    """Emit delay changes between each vehicle's consecutive reports, including duplicates, as windows close.

    Each vehicle's last finalized report is kept as state for comparison with its next report.
    """

    def process_batch(
        batch: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        history = state.unionByName(batch.drop("copies"))
        return delays.delay_changes(history).unionByName(
            _zero_changes_for_duplicates(batch)
        ), _last_reports(history, 1)

    step = MicroBatchStep(
        process_batch, DELAY_CHANGE_SCHEMA, report_schema(*_CHANGE_INPUT_COLUMNS)
    )
    return Flow(_finalized_reports(reports, ticks, lateness_ms, window_ms), step)


def stream_ranked_improvements(
    reports: DataFrame,
    ticks: DataFrame | None = None,
    lateness_ms: int = LATENESS_MS,
    window_ms: int = delays.RANKING_WINDOW_MS,
) -> Flow:
    """Rank delay improvements per window, largest first. Each window is emitted in full, so its ranks are final."""

    def process_batch(
        batch: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        history = state.unionByName(batch.drop("copies"))
        improvements = delays.delay_improvements(delays.delay_changes(history))
        return delays.rank_improvements(improvements, window_ms), _last_reports(
            history, 1
        )

    step = MicroBatchStep(
        process_batch, RANKED_IMPROVEMENT_SCHEMA, report_schema(*_CHANGE_INPUT_COLUMNS)
    )
    return Flow(_finalized_reports(reports, ticks, lateness_ms, window_ms), step)


def stream_settled_improvements(
    reports: DataFrame,
    ticks: DataFrame | None = None,
    lateness_ms: int = LATENESS_MS,
    window_ms: int = delays.RANKING_WINDOW_MS,
    buffer_size: int = 4,
) -> Flow:
    """Emit each delay improvement once its reports are the oldest pair among ``buffer_size`` consecutive reports.

    Each vehicle's buffer fills at its own rate, so ranks only compare rows from the same window and micro-batch.
    """

    def process_batch(
        batch: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        # Cap duplicates at the buffer size, since any more would only add zero changes.
        exploded = batch.withColumn(
            "copies", expr(f"explode(sequence(1L, least(copies, {buffer_size})))")
        )
        history = state.unionByName(exploded.drop("copies"))
        improvements = delays.delay_improvements(
            delays.settled_delay_changes(history, buffer_size).drop("seq")
        )
        return delays.rank_improvements(improvements, window_ms), _last_reports(
            history, buffer_size - 1
        )

    step = MicroBatchStep(
        process_batch, RANKED_IMPROVEMENT_SCHEMA, report_schema(*_CHANGE_INPUT_COLUMNS)
    )
    return Flow(_finalized_reports(reports, ticks, lateness_ms, window_ms), step)


def stream_delay_extremes(
    reports: DataFrame,
    ticks: DataFrame | None = None,
    size_ms: int = delays.SLIDING_WINDOW_MS,
    slide_ms: int = delays.SLIDE_MS,
    lateness_ms: int = LATENESS_MS,
    by: tuple[str, ...] = (),
) -> Flow:
    """Emit the min and max delay of each sliding window when it closes, fleet-wide or per ``by`` group.

    Only reports from delayed vehicles advance the watermark. A late-arriving report still counts in any of
    its windows that remain open, so reports are not pre-aggregated into panes as in the batch version.
    """
    return Flow(
        with_event_time(
            delayed_vehicles(drop_null_rows(reports, *by)), lateness_ms, ticks
        )
        .groupBy(*by, event_window(size_ms, slide_ms), SHIFTED_TIME_COL)
        .agg(*delays.delay_range_aggs())
        .select(
            *by,
            window_bound("start"),
            window_bound("end"),
            "min_delay",
            "max_delay",
            "elements_len",
        )
    )


def stream_gap_extremes(reports: DataFrame, n: int = cadence.HISTORY_LENGTH) -> Flow:
    """Emit the min and max gap over each vehicle's last ``n`` reports, one row per report from the ``n``-th onward.

    There is no watermark: each report is processed in the micro-batch it arrives in, however late.
    Each vehicle's latest ``n - 1`` timestamps are kept as state and merged with the new ones.
    """

    def process_batch(
        batch: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        history = state.unionByName(batch)
        return cadence.report_gap_extremes(history, n), newest_reports(
            history, n - 1, ["lastupdate"]
        ).drop("recency")

    report_times = drop_null_rows(reports, "id", "lastupdate").select(
        "id", "lastupdate"
    )
    return Flow(
        report_times,
        MicroBatchStep(
            process_batch, GAP_EXTREMES_SCHEMA, report_schema(*report_times.columns)
        ),
    )
