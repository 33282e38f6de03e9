"""Sessionization of consecutive reports into runs of any length, such as trips, stays and delay episodes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    max_by,
    min_by,
    when,
)

from fleetlens.operators.slices import SLICE_COL, slice_window
from fleetlens.operators.timeline import VEHICLE_KEYS


class RunAggregate(NamedTuple):
    """A two-phase run aggregate: ``of_reports`` computes per-slice partial results and ``of_pieces`` merges them."""

    of_reports: Column
    of_pieces: Callable[[str], Column]


def value_at_start(column: Column | str) -> RunAggregate:
    """Return an aggregate for the value in the run's first report, even if null."""
    return RunAggregate(
        min_by(column, "lastupdate"), lambda name: min_by(name, "end_ms")
    )


def value_at_end(column: Column | str) -> RunAggregate:
    """Return an aggregate for the value in the run's last report, even if null."""
    return RunAggregate(
        max_by(column, "lastupdate"), lambda name: max_by(name, "end_ms")
    )


def _time_if_not_null(value_col: str, time_col: str) -> Column:
    return expr(f"if({value_col} IS NULL, NULL, {time_col})")


def first_non_null(column: str) -> RunAggregate:
    """Return an aggregate for the run's first non-null value."""
    return RunAggregate(
        min_by(column, _time_if_not_null(column, "lastupdate")),
        lambda name: min_by(name, _time_if_not_null(name, "end_ms")),
    )


def last_non_null(column: str) -> RunAggregate:
    """Return an aggregate for the run's last non-null value."""
    return RunAggregate(
        max_by(column, _time_if_not_null(column, "lastupdate")),
        lambda name: max_by(name, _time_if_not_null(name, "end_ms")),
    )


def max_value(column: Column | str) -> RunAggregate:
    """Return an aggregate for the run's maximum value."""
    return RunAggregate(F.max(column), F.max)


def distinct_values(column: str) -> RunAggregate:
    """Return an aggregate for the run's distinct values. Intended for low-cardinality columns such as stop IDs."""
    return RunAggregate(
        collect_set(column), lambda name: array_distinct(flatten(collect_list(name)))
    )


def count_from_row_numbers(row_number_col: str) -> RunAggregate:
    """Count reports from their consecutive row numbers within a slice, so interior rows can be filtered out."""
    return RunAggregate(
        (F.max(row_number_col) - F.min(row_number_col) + 1).cast("bigint"), F.sum
    )


def differs_from_previous(*columns: str) -> Column:
    """Return true if any of these non-null columns differs from ``previous_<column>`` or has no previous value."""
    return expr(
        " OR ".join(
            f"{column} IS DISTINCT FROM previous_{column}" for column in columns
        )
    )


def collapse_runs(
    track: DataFrame,
    is_run_start: Column,
    keys: Sequence[str] = VEHICLE_KEYS,
    **aggs: RunAggregate,
) -> DataFrame:
    """Aggregate each run into one row with ``keys``, ``start_ms``, ``end_ms``, ``reports`` and the ``aggs``.

    ``track`` must include ``SLICE_COL``. A run begins at every row where ``is_run_start`` is true, which
    must include the first row of each group. Runs are first partially aggregated within each slice, with
    no additional shuffle. Only a slice's first and last partial runs can cross a slice boundary, so only
    those are merged across slices.
    """
    aggs = {
        "end_ms": max_value("lastupdate"),
        "reports": RunAggregate(count("*"), F.sum),
    } | aggs
    run_start_ms = F.max(when(is_run_start, col("lastupdate"))).over(
        slice_window(keys, ["lastupdate"])
    )
    partial_runs = (
        track.withColumn("start_ms", run_start_ms)
        .groupBy(*keys, SLICE_COL, "start_ms")
        .agg(*(agg.of_reports.alias(name) for name, agg in aggs.items()))
    )
    is_within_slice = col("start_ms") < F.max("start_ms").over(
        Window.partitionBy(*keys, SLICE_COL)
    )
    return (
        partial_runs.withColumn(
            "_enclosing_slice", when(is_within_slice, col(SLICE_COL))
        )
        .withColumn(
            "start_ms",
            F.max("start_ms").over(
                Window.partitionBy(*keys, "_enclosing_slice").orderBy("end_ms")
            ),
        )
        .groupBy(*keys, "_enclosing_slice", "start_ms")
        .agg(*(agg.of_pieces(name).alias(name) for name, agg in aggs.items()))
        .drop("_enclosing_slice")
    )
