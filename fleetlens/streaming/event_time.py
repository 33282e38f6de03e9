"""Event-time handling for report streams: watermarks, and ticks that advance them while the feed is idle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from fleetlens.functions.clock import DAY_MS, SECOND_MS, floor_to

LATENESS_MS = 20 * SECOND_MS

# Close to Spark's maximum timestamp. A tick at this time closes every window.
END_OF_TIME_MS = 9_000_000_000_000_000

# Spark's initial watermark is the Unix epoch, so pre-1970 timestamps from a reset clock would be late from
# the start. Event time is therefore offset by 2,000 years, which preserves the day and time of day.
_EVENT_TIME_OFFSET_MS = 5 * 146_097 * DAY_MS

# The range of days representable as event time, with a margin for windows on both sides.
_FIRST_DAY_MS = DAY_MS - _EVENT_TIME_OFFSET_MS
_LAST_DAY_MS = (END_OF_TIME_MS // DAY_MS - 2) * DAY_MS

SHIFTED_TIME_COL = "moved_ms"
_CLOCK_AHEAD_COL = "clock_ahead"


def flag_future_timestamps(
    reports: DataFrame, max_ahead_ms: int, arrival_ms: Column
) -> DataFrame:
    """Flag reports dated more than ``max_ahead_ms`` after their arrival so they do not advance the watermark.

    Flagged reports are not dropped. They stay in state until event time reaches their windows or the feed is drained.
    """
    return reports.withColumn(
        _CLOCK_AHEAD_COL, col("lastupdate") > arrival_ms + max_ahead_ms
    )


def trusted_time(reports: DataFrame) -> Column:
    """Return ``lastupdate`` for tracking event-time progress, or null if it is flagged as a future timestamp."""
    return (
        when(~col(_CLOCK_AHEAD_COL), col("lastupdate"))
        if _CLOCK_AHEAD_COL in reports.columns
        else col("lastupdate")
    )


def with_event_time(
    reports: DataFrame, lateness_ms: int = LATENESS_MS, ticks: DataFrame | None = None
) -> DataFrame:
    """Add ``event_time``, derived from ``lastupdate``, with a watermark delay of ``lateness_ms``.

    ``ticks`` is a stream of ``tick_ms`` values. A tick advances the watermark like a report with that
    timestamp, but is not emitted. Reports with a null timestamp are dropped.

    An out-of-range timestamp, such as one in nanoseconds, is shifted by whole days to the nearest valid day and
    does not advance the watermark. Group by :data:`SHIFTED_TIME_COL` as well as by window to undo the shift.
    """
    day = floor_to("lastupdate", DAY_MS)
    clamped_day = least(greatest(day, lit(_FIRST_DAY_MS)), lit(_LAST_DAY_MS))
    events = reports.filter("lastupdate IS NOT NULL").withColumn(
        SHIFTED_TIME_COL, day - clamped_day
    )
    if ticks is None:
        events = events.withColumn("tick_ms", lit(None).cast("bigint"))
    else:
        events = events.unionByName(ticks, allowMissingColumns=True)
    progress_ms = coalesce(
        "tick_ms",
        when(col(SHIFTED_TIME_COL) == 0, trusted_time(reports)),
        lit(-_EVENT_TIME_OFFSET_MS),
    )
    # The filter and coalesce below reference event_time only to stop Spark from dropping ticks before the watermark.
    watermarked = (
        events.withColumn(
            "event_time", timestamp_millis(progress_ms + _EVENT_TIME_OFFSET_MS)
        )
        .withWatermark("event_time", f"{lateness_ms} milliseconds")
        .filter("tick_ms IS NULL OR unix_millis(event_time) < 0")
    )
    # Spark identifies the watermark column by its metadata, so copy that metadata to the report's own timestamp.
    report_time = coalesce(
        timestamp_millis(
            col("lastupdate") - col(SHIFTED_TIME_COL) + _EVENT_TIME_OFFSET_MS
        ),
        "event_time",
    )
    metadata = watermarked.schema["event_time"].metadata
    return watermarked.select(
        *reports.columns,
        SHIFTED_TIME_COL,
        report_time.alias("event_time", metadata=metadata),
    )


def event_window(
    size_ms: int, slide_ms: int | None = None, time_col: str = "event_time"
) -> Column:
    """Return epoch-aligned windows over ``event_time``, or over the windows of an upstream aggregation."""
    slide_ms = slide_ms or size_ms
    size, slide, offset = (
        f"{ms} milliseconds"
        for ms in (size_ms, slide_ms, _EVENT_TIME_OFFSET_MS % slide_ms)
    )
    return window(time_col, size, slide, offset)


def window_bound(bound: str) -> Column:
    """Return the ``"start"`` or ``"end"`` bound in epoch milliseconds, as ``window_start`` or ``window_end``."""
    return (
        unix_millis(f"window.{bound}") - _EVENT_TIME_OFFSET_MS + col(SHIFTED_TIME_COL)
    ).alias(f"window_{bound}")
