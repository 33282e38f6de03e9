"""Delay changes between consecutive reports (task 3) and min/max delay over sliding windows (task 4)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lag, lead

from fleetlens.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    sliding_window_starts,
    format_utc,
)
from fleetlens.operators.filters import delayed_vehicles, drop_null_rows
from fleetlens.operators.slices import (
    with_cross_slice_columns,
    with_row_number,
    with_rank,
)
from fleetlens.operators.timeline import (
    ARRIVAL_ORDER,
    CONTENT_ORDER,
    VEHICLE_KEYS,
    newest_reports,
    slice_by_vehicle,
)

RANKING_WINDOW_MS = 10 * SECOND_MS
SLIDING_WINDOW_MS = 3 * MINUTE_MS
SLIDE_MS = 10 * SECOND_MS

_DELAY_CHANGE_EXPRS = (
    "previous_delay - delay AS improvement",
    "previous_delay",
    "delay AS current_delay",
    "lastupdate",
)


def _previous_delay(window: WindowSpec) -> dict[str, Column]:
    return {"previous_delay": lag("delay").over(window)}


def delay_changes(
    reports: DataFrame, order: Sequence[str] = CONTENT_ORDER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of consecutive reports of a vehicle, ignoring reports with a null delay.

    ``improvement`` is the previous delay minus the current delay. ``lastupdate`` and the ``keep``
    columns come from the newer report.
    """
    history = slice_by_vehicle(drop_null_rows(reports, "delay"), order, "delay", *keep)
    pairs = with_cross_slice_columns(
        history, VEHICLE_KEYS, order, _previous_delay, before=1
    )
    return drop_null_rows(pairs, "previous_delay").selectExpr(
        "id", *_DELAY_CHANGE_EXPRS, *keep
    )


def validate_buffer_size(buffer_size: int) -> None:
    """Raise ``ValueError`` if the buffer is too small to hold a pair of reports."""
    if buffer_size < 2:
        raise ValueError("a buffer must hold at least the two reports of a pair")


def settled_delay_changes(
    reports: DataFrame, buffer_size: int = 4, order: Sequence[str] = CONTENT_ORDER
) -> DataFrame:
    """Return the delay change for the oldest pair in each window of ``buffer_size`` consecutive reports.

    A vehicle's latest changes are withheld because a late-arriving report may still fall between them.
    ``seq`` is the newer report's row number in the vehicle's history.
    """
    validate_buffer_size(buffer_size)
    lookahead = buffer_size - 2

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return _previous_delay(window) | {
            "settled_at": lead("lastupdate", lookahead).over(window)
        }

    history = with_row_number(
        slice_by_vehicle(drop_null_rows(reports, "delay"), order, "delay"),
        VEHICLE_KEYS,
        order,
        "seq",
    )
    pairs = with_cross_slice_columns(
        history, VEHICLE_KEYS, order, build_lag_lead_columns, before=1, after=lookahead
    )
    return drop_null_rows(pairs, "previous_delay", "settled_at").selectExpr(
        "id", "seq", *_DELAY_CHANGE_EXPRS
    )


def delay_improvements(changes: DataFrame) -> DataFrame:
    """Keep changes where the delay decreased, including from zero to negative (running early)."""
    return changes.filter("improvement > 0")


def latest_delay_improvement(
    reports: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return vehicles whose delay decreased in their latest report, ranked by the size of the improvement."""
    valid_reports = drop_null_rows(reports, "id", "lastupdate", "delay")
    latest_pairs = (
        newest_reports(valid_reports, 2, order)
        .groupBy("id")
        .agg(
            expr("max(if(recency = 2, delay, NULL)) AS previous_delay"),
            expr("max(if(recency = 1, delay, NULL)) AS delay"),
            expr("max(lastupdate) AS lastupdate"),
        )
    )
    improvements = delay_improvements(
        latest_pairs.selectExpr("id", *_DELAY_CHANGE_EXPRS)
    )
    return with_rank(improvements, (), [desc("improvement"), "id"]).select(
        "id", "rank", *improvements.columns[1:]
    )


def tumbling_windows(df: DataFrame, size_ms: int = RANKING_WINDOW_MS) -> DataFrame:
    """Add ``window_start``, the start of the fleet-wide, epoch-aligned window containing ``lastupdate``."""
    return df.withColumn("window_start", floor_to("lastupdate", size_ms))


def rank_improvements(
    improvements: DataFrame, window_ms: int = RANKING_WINDOW_MS
) -> DataFrame:
    """Rank improvements within each tumbling window, largest first, prepending ``window_start`` and ``rank``."""
    rank_order = [desc("improvement"), "id", "lastupdate", "previous_delay"]
    ranked = with_rank(
        tumbling_windows(improvements, window_ms), ["window_start"], rank_order
    )
    return ranked.select("window_start", "rank", *improvements.columns)


def delay_range_aggs() -> list[Column]:
    """Return aggregate expressions for ``min_delay``, ``max_delay`` and the report count, ``elements_len``."""
    return [
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        count("*").alias("elements_len"),
    ]


def merge_delay_range_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`delay_range_aggs`."""
    merge_funcs = {"min_delay": F.min, "max_delay": F.max, "elements_len": F.sum}
    return [merge(name).alias(name) for name, merge in merge_funcs.items()]


def delay_extremes(
    reports: DataFrame, size_ms: int = SLIDING_WINDOW_MS, slide_ms: int = SLIDE_MS
) -> DataFrame:
    """Return the minimum delay, maximum delay and count of delayed reports for each non-empty sliding window.

    Window bounds are epoch milliseconds and the end is exclusive. Reports are pre-aggregated to
    one row per slide interval, and only those rows are exploded into the overlapping windows.
    """
    delayed = delayed_vehicles(drop_null_rows(reports, "lastupdate"))
    panes = delayed.groupBy(floor_to("lastupdate", slide_ms).alias("pane")).agg(
        *delay_range_aggs()
    )
    return (
        panes.withColumn(
            "window_start", explode(sliding_window_starts("pane", size_ms, slide_ms))
        )
        .groupBy("window_start", (col("window_start") + size_ms).alias("window_end"))
        .agg(*merge_delay_range_aggs())
    )


def format_window_bounds(windows: DataFrame) -> DataFrame:
    """Convert ``window_start`` and ``window_end`` from epoch milliseconds to UTC strings."""
    return windows.withColumns(
        {bound: format_utc(bound) for bound in ("window_start", "window_end")}
    )
