"""Training examples for the predictive models: reports labelled with their vehicle's later outcome.

Features come from the report's own fields, so a model can score live reports directly. Labels come
only from the input reports, so examples built from reports before a cutoff time do not leak later
data. Building each kind of example takes one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, last, lit, when

from fleetlens.functions.clock import HOUR_MS, MINUTE_MS
from fleetlens.operators.filters import is_active, all_not_null
from fleetlens.operators.slices import slice_window
from fleetlens.operators.timeline import VEHICLE_KEYS
from fleetlens.operators.tracks import along_track

# A vehicle's location and destination, which determine how much delay it can still accumulate or recover.
SEGMENT_KEYS = ("laststopid", "finalstopid")

# Delays outside this range (in minutes) come from matching the wrong timetable day.
PLAUSIBLE_DELAY_RANGE = (-60, 120)

# As-of tolerance: a report up to this long after the target time still counts as a match.
_TOLERANCE_MS = MINUTE_MS


def has_plausible_delay() -> Column:
    """Return whether the vehicle is active and its delay is within the plausible range."""
    return is_active() & col("delay").between(*PLAUSIBLE_DELAY_RANGE)


def is_running_late() -> Column:
    """Return whether a report has a plausible, positive delay."""
    return has_plausible_delay() & (col("delay") > 0)


def is_under_way() -> Column:
    """Return whether the vehicle is active and has not yet reached its final stop."""
    return is_active() & (col("laststopid") != col("finalstopid"))


def _with_future_delay(slices: DataFrame, lookahead_ms: int) -> DataFrame:
    """Add the vehicle's delay ``lookahead_ms`` later as ``actual_delay``, dropping rows with no matching report.

    This is a forward as-of lookup. Each row is exploded into itself and a probe row ``lookahead_ms`` later,
    which picks up the next report. A sliding frame's per-row cost would grow with the number of reports
    in the frame, making it expensive for vehicles that flood the feed.
    """
    sort_time = expr(f"if(_asking, lastupdate + {lookahead_ms}, lastupdate)")
    future_window = slice_window(
        VEHICLE_KEYS, [sort_time.desc(), "_asking"]
    ).rowsBetween(Window.unboundedPreceding, 0)
    next_report_columns = {
        name: last(expr(f"if(_asking, NULL, {column})"), ignorenulls=True).over(
            future_window
        )
        for name, column in (("actual_delay", "delay"), ("_answered_ms", "lastupdate"))
    }
    return (
        slices.withColumn("_asking", explode(lit([False, True])))
        .withColumns(next_report_columns)
        .filter(
            f"_asking AND _answered_ms - lastupdate <= {lookahead_ms + _TOLERANCE_MS}"
        )
        .drop("_asking", "_answered_ms")
    )


def _time_until(condition: Column, *extra_keys: str) -> Column:
    """Return the milliseconds until the vehicle's next report that meets ``condition`` and matches on ``extra_keys``."""
    future_window = slice_window([*VEHICLE_KEYS, *extra_keys], [desc("lastupdate")])
    return F.min(when(condition, col("lastupdate"))).over(future_window) - col(
        "lastupdate"
    )


def future_delay_examples(
    reports: DataFrame, horizon_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Label reports with ``actual_delay``, their vehicle's delay ``horizon_ms`` later."""

    def add_label(slices: DataFrame) -> DataFrame:
        return _with_future_delay(slices, horizon_ms)

    return along_track(
        reports,
        has_plausible_delay(),
        ["delay", *SEGMENT_KEYS],
        add_label,
        after_ms=horizon_ms + _TOLERANCE_MS,
    )


def recovery_examples(
    reports: DataFrame, horizon_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Label delayed reports with ``recovered``: whether the vehicle was on time at any point within ``horizon_ms``.

    The vehicle must still be reporting at the end of the horizon, so missing data is not labelled as a failure.
    """
    recovered = coalesce(_time_until(col("delay") <= 0) <= horizon_ms, lit(False))

    def add_label(slices: DataFrame) -> DataFrame:
        observed = _with_future_delay(
            slices.withColumn("recovered", recovered), horizon_ms - _TOLERANCE_MS
        )
        return observed.filter("delay > 0").drop("actual_delay")

    return along_track(
        reports,
        has_plausible_delay(),
        ["delay", *SEGMENT_KEYS],
        add_label,
        after_ms=horizon_ms,
    )


def final_stop_examples(reports: DataFrame, max_trip_ms: int = HOUR_MS) -> DataFrame:
    """Label reports of vehicles en route with ``actual_ms``, the time until they reached their final stop."""
    location_columns = ("routeid", *SEGMENT_KEYS)
    remaining_ms = _time_until(
        col("laststopid") == col("finalstopid"), "routeid", "finalstopid"
    )

    def add_label(slices: DataFrame) -> DataFrame:
        return slices.withColumn("actual_ms", remaining_ms).filter(
            col("actual_ms").between(1, max_trip_ms)
        )

    return along_track(
        reports,
        is_active() & all_not_null(*location_columns),
        location_columns,
        add_label,
        after_ms=max_trip_ms,
    )
