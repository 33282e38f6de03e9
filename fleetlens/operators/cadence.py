"""Intervals between a vehicle's consecutive reports (task 5)."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, col, lag

from fleetlens.operators.filters import drop_null_rows
from fleetlens.operators.slices import with_cross_slice_columns, with_row_number
from fleetlens.operators.timeline import ARRIVAL_ORDER, VEHICLE_KEYS, slice_by_vehicle

HISTORY_LENGTH = 10


def collect_full_histories(reports: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return ``id`` and ``history`` for each report from a vehicle's ``n``-th onwards.

    ``history`` is an array of the last ``n`` report timestamps, oldest first.
    """
    if n < 2:
        raise ValueError("a history needs at least two reports to hold a gap")

    def build_history_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "history": array(
                *(
                    lag("lastupdate", offset).over(window)
                    for offset in reversed(range(n))
                )
            )
        }

    timestamps = slice_by_vehicle(reports, ["lastupdate"])
    histories = with_cross_slice_columns(
        timestamps, VEHICLE_KEYS, ["lastupdate"], build_history_column, before=n - 1
    )
    return histories.filter("history[0] IS NOT NULL").select("id", "history")


def interval_extremes(n: int) -> list[str]:
    """Build SQL for ``min_interval`` and ``max_interval`` over ``history``, a sorted array of ``n`` timestamps."""
    gaps = ", ".join(
        f"history[{newer}] - history[{older}]" for older, newer in pairwise(range(n))
    )
    return [
        f"array_min(array({gaps})) AS min_interval",
        f"array_max(array({gaps})) AS max_interval",
    ]


def report_gaps(reports: DataFrame) -> DataFrame:
    """Return ``gap_ms`` since the previous report, skipping each vehicle's first. Duplicates have a gap of 0."""
    return collect_full_histories(reports, 2).selectExpr(
        "id", "history[1] AS lastupdate", "history[1] - history[0] AS gap_ms"
    )


def report_gap_extremes(reports: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return the minimum and maximum gap, in milliseconds, over a rolling window of ``n`` reports per vehicle.

    ``span_start`` is the oldest timestamp in the window and ``datetime_to`` the newest. ``datetime_from``
    is the second oldest, which becomes the start once the window advances.
    """
    return collect_full_histories(reports, n).selectExpr(
        "id",
        "history[0] AS span_start",
        "history[1] AS datetime_from",
        f"history[{n - 1}] AS datetime_to",
        *interval_extremes(n),
    )


def report_deltas(reports: DataFrame) -> DataFrame:
    """Return the elapsed time and delay change since the previous report, skipping each vehicle's first."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap_ms": col("lastupdate") - lag("lastupdate").over(window),
            "previous_delay": lag("delay").over(window),
        }

    history = with_row_number(
        slice_by_vehicle(reports, ARRIVAL_ORDER, "delay"),
        VEHICLE_KEYS,
        ARRIVAL_ORDER,
        "seq",
    )
    pairs = drop_null_rows(
        with_cross_slice_columns(
            history, VEHICLE_KEYS, ARRIVAL_ORDER, build_lag_columns, before=1
        ),
        "gap_ms",
    )
    return pairs.selectExpr(
        "id",
        "seq",
        "lastupdate",
        "gap_ms",
        "previous_delay",
        "delay AS current_delay",
        "previous_delay - delay AS improvement",
    )
