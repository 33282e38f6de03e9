"""Console formatting for task results, evaluated on the executors.

Each renderer adds a ``line`` column, which is null if any displayed field is null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, when

from fleetlens.functions.clock import as_column, format_utc

# Console formats for tasks 1 to 5. Downstream tools depend on these exact formats, including whitespace.
POSITION_FORMAT = (
    "id: %6s | vtype: %2d | ltype: %2d | lat: %.4f | lng: %.4f | bearing: %5.1f | "
    "lineid: %4d | routeid: %5d | delay: %4.1f | lastupdate: %s | "
)
FINAL_STOP_FORMAT = "id: %6s | laststopid: %5d | finalstopid: %5d | "
IMPROVEMENT_FORMAT = "ID: %s | improvement: %.2f | previous Delay: %.2f | current Delay: %.2f | lastupdate: %s"
DELAY_EXTREMES_FORMAT = "window start: %s | window end: %s | elements: %4d | min delay: %5.2f | max delay: %5.2f | "
GAP_EXTREMES_FORMAT = (
    "ID: %6s | From: %s | To: %s | Min Interval: %5.2fs | Max Interval: %5.2fs"
)


def _with_formatted_line(
    df: DataFrame, template: str, *fields: Column | str
) -> DataFrame:
    all_not_null = reduce(and_, (as_column(field).isNotNull() for field in fields))
    return df.withColumn("line", when(all_not_null, format_string(template, *fields)))


def render_positions(reports: DataFrame) -> DataFrame:
    """Format each report's vehicle position, transit line and delay."""
    display_cols = (
        "id",
        "vtype",
        "ltype",
        "lat",
        "lng",
        "bearing",
        "lineid",
        "routeid",
        "delay",
    )
    return _with_formatted_line(
        reports, POSITION_FORMAT, *display_cols, format_utc("lastupdate")
    )


def render_final_stops(reports: DataFrame) -> DataFrame:
    """Format each report's vehicle ID, last stop and final stop."""
    return _with_formatted_line(
        reports, FINAL_STOP_FORMAT, "id", "laststopid", "finalstopid"
    )


def render_improvements(improvements: DataFrame) -> DataFrame:
    """Format each delay improvement with the previous and current delay."""
    display_cols = ("id", "improvement", "previous_delay", "current_delay")
    return _with_formatted_line(
        improvements, IMPROVEMENT_FORMAT, *display_cols, format_utc("lastupdate")
    )


def render_delay_extremes(windows: DataFrame) -> DataFrame:
    """Format each window's bounds, report count and min/max delay. The bounds must already be strings."""
    display_cols = (
        "window_start",
        "window_end",
        "elements_len",
        "min_delay",
        "max_delay",
    )
    return _with_formatted_line(windows, DELAY_EXTREMES_FORMAT, *display_cols)


def render_gap_extremes(extremes: DataFrame) -> DataFrame:
    """Format each vehicle's min/max interval between recent reports, in seconds."""
    time_bounds = (format_utc("datetime_from"), format_utc("datetime_to"))
    interval_seconds = (col("min_interval") / 1000, col("max_interval") / 1000)
    return _with_formatted_line(
        extremes, GAP_EXTREMES_FORMAT, "id", *time_bounds, *interval_seconds
    )
