"""Build tracks: each vehicle's reports, deduplicated and ordered by event time.

Units resend reports, sometimes with corrections. For each ``id`` and ``lastupdate``, a track keeps
the last report received. This leaves at most one row per vehicle and millisecond, which bounds the
size of each time slice regardless of how many reports the vehicle sends.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, when

from fleetlens.operators.filters import is_active, all_not_null, drop_null_rows
from fleetlens.operators.slices import (
    SLICE_COL,
    with_cross_slice_columns,
    profile_skew,
    repartition_by_row_count,
    slice_window,
    apply_with_overlap,
)
from fleetlens.operators.timeline import ARRIVAL_ORDER, VEHICLE_KEYS, event_hour


def last_received_aggs(*columns: str) -> list[Column]:
    """Return aggregate expressions that select ``columns`` from the last row received.

    Rows with the same ``received_at`` are duplicates, so all values come from one row. Aggregating
    each column separately lets Spark use hash aggregation for numeric columns; a struct would not.
    """
    return [expr(f"max_by({column}, received_at) AS {column}") for column in columns]


def get_latest_versions(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the last report received per ``id`` and ``lastupdate``, unordered. Pre-aggregates before the shuffle."""
    return (
        drop_null_rows(reports, "id", "lastupdate")
        .groupBy("id", "lastupdate")
        .agg(*last_received_aggs(*columns))
    )


class NeighbourSpec(NamedTuple):
    """The lag and lead columns to add, named ``previous_<column>`` and ``next_<column>``.

    Values are null if the adjacent row is missing or more than ``within_ms`` away.
    """

    previous: Sequence[str] = ()
    following: Sequence[str] = ()
    within_ms: int | None = None

    def columns(self, window: WindowSpec) -> dict[str, Column]:
        """Build the lag and lead expressions over a window ordered by ``lastupdate``."""
        exprs = {}
        for prefix, shift, columns in (
            ("previous", lag, self.previous),
            ("next", lead, self.following),
        ):
            if columns:
                gap_ms = F.abs(shift("lastupdate").over(window) - col("lastupdate"))
                in_range = (
                    lit(True) if self.within_ms is None else gap_ms <= self.within_ms
                )
                exprs |= {
                    f"{prefix}_{column}": when(in_range, shift(column).over(window))
                    for column in columns
                }
        return exprs

    def added_in_slices(
        self, slices: DataFrame, keys: Sequence[str] = VEHICLE_KEYS
    ) -> DataFrame:
        """Add the lag and lead columns, computed within each slice."""
        return slices.withColumns(self.columns(slice_window(keys, ["lastupdate"])))

    def reach(self) -> dict[str, int]:
        """Return the maximum lookback and lookahead as keyword arguments for :func:`apply_with_overlap`."""
        return {
            "before_ms": self.within_ms * bool(self.previous),
            "after_ms": self.within_ms * bool(self.following),
        }


def with_neighbours(
    track: DataFrame, neighbours: NeighbourSpec, keys: Sequence[str] = VEHICLE_KEYS
) -> DataFrame:
    """Add lag and lead columns, keeping ``SLICE_COL``. ``lastupdate`` must be unique within each group."""
    if neighbours.within_ms is not None:
        return apply_with_overlap(
            track, partial(neighbours.added_in_slices, keys=keys), **neighbours.reach()
        )
    slices = (
        track
        if SLICE_COL in track.columns
        else track.withColumn(SLICE_COL, event_hour())
    )
    before = int(bool(neighbours.previous))
    after = int(bool(neighbours.following))
    return with_cross_slice_columns(
        slices, keys, ["lastupdate"], neighbours.columns, before=before, after=after
    )


def along_track(
    reports: DataFrame,
    predicate: Column,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    **overlap: int,
) -> DataFrame:
    """Deduplicate the reports matching ``predicate`` and apply ``transform`` via :func:`apply_with_overlap`.

    Sorting a vehicle's reports also makes duplicates adjacent, so ordering and deduplication share one
    shuffle, whose partition count scales with the number of reports. Only skewed vehicle-hours are
    deduplicated beforehand.
    """
    versions = reports.filter(all_not_null("id", "lastupdate") & predicate).select(
        "id", *ARRIVAL_ORDER, *columns
    )
    row_count, is_skewed = profile_skew(
        drop_null_rows(reports, "id", "lastupdate"), "id", event_hour()
    )
    if is_skewed is not None:
        deduplicated = get_latest_versions(versions.filter(is_skewed), *columns)
        versions = versions.filter(~is_skewed).unionByName(
            deduplicated, allowMissingColumns=True
        )
    is_latest = (
        ~lead("lastupdate")
        .over(slice_window(VEHICLE_KEYS, ARRIVAL_ORDER))
        .eqNullSafe(col("lastupdate"))
    )

    def deduplicate_and_transform(slices: DataFrame) -> DataFrame:
        flagged = repartition_by_row_count(
            slices, row_count, *VEHICLE_KEYS, SLICE_COL
        ).withColumn("_final", is_latest)
        return transform(flagged.filter("_final").drop("_final", "received_at"))

    return apply_with_overlap(versions, deduplicate_and_transform, **overlap)


def build_vehicle_track(
    reports: DataFrame,
    predicate: Column,
    columns: Sequence[str],
    neighbours: NeighbourSpec | None = None,
) -> DataFrame:
    """Build tracks from reports matching ``predicate``, with any ``neighbours``, partitioned by vehicle and slice."""
    if neighbours is not None and neighbours.within_ms is not None:
        return along_track(
            reports,
            predicate,
            columns,
            neighbours.added_in_slices,
            **neighbours.reach(),
        )
    track = along_track(reports, predicate, columns, lambda slices: slices)
    return track if neighbours is None else with_neighbours(track, neighbours)


def build_active_track(
    reports: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    neighbours: NeighbourSpec | None = None,
) -> DataFrame:
    """Build tracks from active reports with non-null ``required`` columns, selecting those and ``optional``."""
    return build_vehicle_track(
        reports,
        all_not_null(*required) & is_active(),
        [*required, *optional],
        neighbours,
    )
