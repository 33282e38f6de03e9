"""Time arithmetic on epoch milliseconds.

All functions use UTC regardless of the session time zone, so jobs never need to reconfigure
a session they do not own.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    try_multiply,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def floor_to(col: Column | str, step: int) -> Column:
    """Round ``col`` toward negative infinity to a multiple of ``step``."""
    col = as_column(col)
    return col - pmod(col, lit(step))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(as_column(epoch_ms) / DAY_MS).try_cast("int"))


def hour_of_day(epoch_ms: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return (pmod(as_column(epoch_ms), lit(DAY_MS)) / HOUR_MS).cast("int")


def format_utc(epoch_ms: Column | str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds; null if out of range."""
    since_epoch = try_multiply(
        expr("interval '0.001' second"), floor_to(epoch_ms, SECOND_MS)
    )
    return (expr(_EPOCH) + since_epoch).cast("string")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to epoch microseconds."""
    date = f"cast({timestamp_col} as date)"
    time_of_day = f"{timestamp_col} - cast({date} as timestamp_ntz)"
    return expr(
        f"unix_date({date}) * {DAY_MS * 1000}L + cast(({time_of_day}) * 1000000 as bigint)"
    )


def epoch_millis(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to epoch milliseconds, rounding down."""
    return call_function("div", floor_to(epoch_micros(timestamp_col), 1000), lit(1000))


def sliding_window_starts(
    pane_start: Column | str, size_ms: int, slide_ms: int
) -> Column:
    """Return the start times of all epoch-aligned sliding windows containing a pane of length ``slide_ms``."""
    if slide_ms <= 0 or size_ms <= 0 or size_ms % slide_ms:
        raise ValueError(
            f"window size {size_ms} ms must be a positive multiple of its slide {slide_ms} ms"
        )
    pane_start = as_column(pane_start)
    return sequence(pane_start - (size_ms - slide_ms), pane_start, lit(slide_ms))
