"""Infer stop positions and the route geometry between them from vehicle tracks alone.

Every coordinate is a median over *passes*, where a pass is one vehicle-hour at a location. This is robust
to GPS spikes and occasional detours, and gives a vehicle that floods the feed no extra weight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lag,
    lit,
    percentile_approx,
    row_number,
    zeroifnull,
)

from fleetlens.functions.clock import HOUR_MS, floor_to
from fleetlens.functions.geo import great_circle_m, project_on_segment, valid_position
from fleetlens.operators.arrivals import stop_arrivals
from fleetlens.operators.filters import active_vehicles
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.spatial import route_segments
from fleetlens.sources.storage import materialize


def _aggregate_median_positions(positions: DataFrame, *group_keys: str) -> DataFrame:
    """Compute each group's median ``lat`` and ``lng`` across passes, and its number of ``passes``."""
    medians = (
        percentile_approx(axis, 0.5, 1000).alias(axis) for axis in ("lat", "lng")
    )
    return (
        positions.groupBy(*group_keys, "id", floor_to("lastupdate", HOUR_MS))
        .agg(*(avg(axis).alias(axis) for axis in ("lat", "lng")))
        .groupBy(*group_keys)
        .agg(*medians, count("*").alias("passes"))
    )


def learn_stop_positions(reports: DataFrame) -> DataFrame:
    """Locate each stop where vehicles first report it. Returns ``stopid``, ``lat``, ``lng`` and ``passes``."""
    return _aggregate_median_positions(
        stop_arrivals(reports.filter(valid_position()), ["lat", "lng"]), "stopid"
    )


def learn_route_shapes(
    reports: DataFrame,
    route_stops: DataFrame,
    spacing_m: float = 50,
    min_passes: int = 2,
) -> DataFrame:
    """Infer the shape of every listed route that appears in the reports, as points numbered by ``point_no``.

    A point with a ``stopid`` is a stop. Between stops, reports are binned every ``spacing_m``, and each bin
    with at least ``min_passes`` passes yields one point. ``along_m`` is the distance along the inferred shape.
    """
    valid_reports = active_vehicles(reports, "id", "lastupdate", "routeid").filter(
        valid_position()
    )
    stops = materialize(learn_stop_positions(reports))
    served_stops = materialize(
        route_stops.join(
            valid_reports.select("routeid").distinct(), "routeid", "left_semi"
        )
    )
    positions = valid_reports.withColumnRenamed("laststopid", "from_stopid")
    segments = route_segments(served_stops, stops)
    fraction, offset_m = project_on_segment()
    between_stops = (
        lookup_join(
            positions,
            segments,
            ["routeid", "from_stopid"],
            side_rows=served_stops.count(),
        )
        .withColumn("way_m", fraction * col("length_m"))
        .filter(col("way_m").between(spacing_m / 2, col("length_m") - spacing_m / 2))
        .filter(offset_m <= col("length_m"))
        .withColumn("part", floor(col("way_m") / spacing_m + 0.5))
    )
    points = _aggregate_median_positions(
        between_stops, "routeid", "stop_seq", "part"
    ).filter(col("passes") >= min_passes)
    stop_points = served_stops.join(stops, "stopid").withColumn("part", lit(0))
    route_window = Window.partitionBy("routeid").orderBy("stop_seq", "part")
    return (
        stop_points.unionByName(points, allowMissingColumns=True)
        .withColumns(
            {
                f"previous_{axis}": lag(axis).over(route_window)
                for axis in ("lat", "lng")
            }
        )
        .withColumn(
            "step_m",
            zeroifnull(great_circle_m("previous_lat", "previous_lng", "lat", "lng")),
        )
        .select(
            "routeid",
            row_number().over(route_window).alias("point_no"),
            "stop_seq",
            "stopid",
            "lat",
            "lng",
            F.sum("step_m").over(route_window).alias("along_m"),
            "passes",
        )
    )
