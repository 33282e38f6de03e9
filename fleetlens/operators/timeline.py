"""Order reports by event time per vehicle, or by arrival time across the feed, without deduplicating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from fleetlens.functions.clock import HOUR_MS, MINUTE_MS, epoch_micros, floor_to
from fleetlens.operators.filters import drop_null_rows
from fleetlens.operators.slices import (
    SLICE_COL,
    running_max,
    assign_slices,
    top_n_per_group,
)

VEHICLE_KEYS = ("id",)

# Two ways to break event-time ties. Raw messages have no receive time, so their content is the tie-breaker.
ARRIVAL_ORDER = ("lastupdate", "received_at")
CONTENT_ORDER = ("lastupdate", "globalid", "delay")


def event_hour() -> Column:
    """Return ``lastupdate`` truncated to the hour, the key used to slice a vehicle's reports."""
    return floor_to("lastupdate", HOUR_MS)


def slice_by_vehicle(
    reports: DataFrame, order: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``id``, ``order`` and ``columns`` from timestamped reports and assign slices, keeping duplicates."""
    projected = drop_null_rows(reports, "id", "lastupdate").select(
        *dict.fromkeys(["id", *order, *columns])
    )
    return assign_slices(projected, VEHICLE_KEYS, order, by=event_hour())


def slice_by_arrival(
    reports: DataFrame, keys: Sequence[str], slice_ms: int
) -> DataFrame:
    """Assign ``reports`` to slices by arrival time."""
    return assign_slices(
        reports,
        keys,
        ["received_at"],
        by=floor_to(epoch_micros("received_at"), slice_ms * 1000),
    )


def with_max_event_time(reports: DataFrame, **time_cols: Column | str) -> DataFrame:
    """Add ``newest_seen``, the running maximum of ``lastupdate`` in arrival order, including the current report.

    Each entry in ``time_cols`` adds or overrides a running maximum column using another time expression.
    """
    arrivals = slice_by_arrival(reports, (), MINUTE_MS)
    for name, time_col in ({"newest_seen": "lastupdate"} | time_cols).items():
        arrivals = running_max(arrivals, (), ["received_at"], time_col, name)
    return arrivals.drop(SLICE_COL)


def newest_reports(
    reports: DataFrame, count: int, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each vehicle's latest ``count`` reports, ranked by ``recency`` (1 is the latest)."""
    return top_n_per_group(
        reports, VEHICLE_KEYS, [desc(column) for column in order], count, "recency"
    )


def vehicle_timeline(reports: DataFrame, last_n: int = 10) -> DataFrame:
    """Return each vehicle's latest ``last_n`` reports with ``recency`` and ``seq`` (row number in its full history)."""
    valid_reports = drop_null_rows(reports, "id", "lastupdate")
    report_counts = valid_reports.groupBy("id").agg(F.count("*").alias("_reports"))
    rank_cols = {
        "seq": expr("_reports - recency + 1"),
        "recency": col("recency").cast("int"),
    }
    return (
        newest_reports(valid_reports, last_n)
        .join(report_counts, "id")
        .withColumns(rank_cols)
        .drop("_reports")
    )
