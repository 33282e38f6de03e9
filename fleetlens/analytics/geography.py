"""Geospatial analytics: geofences, grid aggregations, stop and route matching, and distance travelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from fleetlens.analytics.quality import DROPOUT_MS, MAX_SPEED_M_PER_S
from fleetlens.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    hour_of_day,
    utc_date,
)
from fleetlens.functions.geo import great_circle_m, project_on_segment, valid_position
from fleetlens.operators import runs
from fleetlens.operators.filters import (
    active_vehicles,
    is_active,
    all_not_null,
    drop_null_rows,
)
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.slices import slice_window
from fleetlens.operators.spatial import (
    inside_area,
    join_areas,
    join_nearby,
    route_segments,
)
from fleetlens.operators.timeline import VEHICLE_KEYS
from fleetlens.operators.tracks import (
    NeighbourSpec,
    build_active_track,
    build_vehicle_track,
)

# A vehicle's position is treated as unknown during reporting gaps longer than this.
TRACKING_GAP_MS = 5 * MINUTE_MS


def area_occupancy(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate report counts, vehicle counts and delay by geofenced area and hour.

    Generalizes task 1 to any number of bounding boxes. An active report is counted in every area that
    contains it, boundaries included. Duplicates are counted.
    """
    positions = active_vehicles(reports, "lastupdate", "lat", "lng").select(
        "id", "lastupdate", "lat", "lng", "delay"
    )
    hourly = (
        join_areas(positions, areas)
        .groupBy("area_id", floor_to("lastupdate", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("reports"),
            count_distinct("id").alias("vehicles"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return hourly.join(areas, "area_id").select(
        "area_id", "hour_start", "area_name", *hourly.columns[2:]
    )


def area_visits(
    reports: DataFrame, areas: DataFrame, max_gap_ms: int = TRACKING_GAP_MS
) -> DataFrame:
    """Sessionize reports into geofence visits, with the delay gained per visit to show where time is lost.

    A visit is a run of a vehicle's consecutive reports inside an area. It ends at a report outside the area
    or a gap longer than ``max_gap_ms``. A position can match many areas, so to limit join fan-out only the
    first and last reports of each visit or slice are kept.
    """
    position_cols = ("lat", "lng")
    track = build_active_track(
        reports,
        position_cols,
        ["delay"],
        NeighbourSpec(previous=position_cols, within_ms=max_gap_ms),
    )
    vehicle_window = slice_window(VEHICLE_KEYS, ["lastupdate"])
    next_position_cols = NeighbourSpec(
        following=position_cols, within_ms=max_gap_ms
    ).columns(vehicle_window)
    is_entry, is_exit = (
        col(f"{prefix}_lat").isNull() | ~inside_area(f"{prefix}_lat", f"{prefix}_lng")
        for prefix in ("previous", "next")
    )
    area_reports = join_areas(
        track.withColumns(
            next_position_cols | {"place": row_number().over(vehicle_window)}
        ),
        areas,
    )
    visits = runs.collapse_runs(
        area_reports.filter(is_entry | is_exit | (col("place") == 1)),
        is_entry,
        ("id", "area_id"),
        reports=runs.count_from_row_numbers("place"),
        delay_in=runs.value_at_start("delay"),
        delay_out=runs.value_at_end("delay"),
    )
    return visits.selectExpr(
        "area_id",
        "id",
        "start_ms AS entered_ms",
        "end_ms AS last_inside_ms",
        "reports",
        "delay_out - delay_in AS delay_gain",
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` columns that index a position on a regular grid."""
    axes = {"cell_y": "lat", "cell_x": "lng"}
    return [
        floor(col(coord_col) * cells_per_degree).alias(cell_col)
        for cell_col, coord_col in axes.items()
    ]


def delay_heatmap(reports: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Aggregate delay by grid cell and hour of day across all dates, to map where and when vehicles run late.

    Uses active reports with a valid position, including duplicates.
    """
    return (
        active_vehicles(reports, "lastupdate", "delay")
        .filter(valid_position())
        .groupBy(
            *grid_cell(cells_per_degree), hour_of_day("lastupdate").alias("hour_of_day")
        )
        .agg(
            count("*").alias("reports"),
            count_distinct("id").alias("vehicles"),
            expr("count_if(delay > 0) AS delayed_reports"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def coverage_dead_zones(reports: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Aggregate feed dropouts by grid cell, to distinguish radio dead zones from faulty devices.

    A dropout is a gap in the :data:`DROPOUT_MS` range after an active report, attributed to that report's
    cell. A high ``dropout_share`` across many ``vehicles`` indicates a dead zone.
    """
    min_gap_ms, max_gap_ms = DROPOUT_MS
    track = build_vehicle_track(
        reports.withColumn("active", is_active()),
        all_not_null("active"),
        ["active", "lat", "lng"],
        NeighbourSpec(following=["lastupdate"], within_ms=max_gap_ms),
    )
    gap_ms = col("next_lastupdate") - col("lastupdate")
    is_dropout = gap_ms > min_gap_ms
    return (
        track.filter(col("active") & valid_position())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(
            count("*").alias("reports"),
            count_if(is_dropout).alias("dropouts"),
            count_distinct(when(is_dropout, col("id"))).alias("vehicles"),
            F.sum(when(is_dropout, gap_ms)).alias("silent_ms"),
        )
        .filter("dropouts > 0")
        .withColumn("dropout_share", col("dropouts") / col("reports"))
    )


def vehicle_position_snapshots(
    reports: DataFrame, interval_ms: int = MINUTE_MS, max_snapshots: int = 3
) -> DataFrame:
    """Return each active vehicle's latest report as of every multiple of ``interval_ms``, for map playback.

    A report is forward-filled into at most ``max_snapshots`` snapshots, and an inactive report hides the
    vehicle. Only the last report in each interval can appear, so the others are dropped before the explode.
    """
    value_cols = ("lat", "lng", "lineid", "delay")
    report = struct(
        "lastupdate", "received_at", is_active().alias("active"), *value_cols
    )
    first_snapshot = col("first_snapshot")
    return (
        drop_null_rows(reports, "id", "lastupdate", "isinactive")
        .groupBy(
            "id",
            floor_to(col("lastupdate") + (interval_ms - 1), interval_ms).alias(
                "first_snapshot"
            ),
        )
        .agg(F.max(report).alias("report"))
        .withColumn(
            "snapshot_ms",
            explode(
                sequence(
                    first_snapshot,
                    first_snapshot + (max_snapshots - 1) * interval_ms,
                    lit(interval_ms),
                )
            ),
        )
        .groupBy("snapshot_ms", "id")
        .agg(F.max("report").alias("report"))
        .filter("report.active")
        .select(
            "snapshot_ms",
            "id",
            *(f"report.{column}" for column in ("lastupdate", *value_cols)),
        )
    )


def _active_reports_with_position(reports: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        active_vehicles(reports)
        .filter(valid_position())
        .select("received_at", "id", "lastupdate", "lat", "lng", *extra_cols)
    )


def nearest_stop_match(
    reports: DataFrame, stops: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Match each report to the nearest stop within ``radius_m``, to validate the reported stop.

    Uses active reports with a valid position; rows ingested twice are deduplicated. Ties on distance go to
    the smallest stop id. ``agrees`` is null if no stop is in range or ``laststopid`` is null.
    """
    stop_locations = (
        stops.filter(valid_position())
        .groupBy(col("lat").alias("place_lat"), col("lng").alias("place_lng"))
        .agg(F.min("stopid").alias("stopid"))
    )
    return (
        join_nearby(
            _active_reports_with_position(reports, "laststopid"),
            stop_locations,
            radius_m,
            "left",
        )
        .withColumn(
            "distance_m", great_circle_m("lat", "lng", "place_lat", "place_lng")
        )
        .groupBy("received_at", "id", "lastupdate", "laststopid")
        .agg(
            F.min(
                when(col("distance_m") <= radius_m, struct("distance_m", "stopid"))
            ).alias("nearest")
        )
        .selectExpr(
            "received_at",
            "id",
            "lastupdate",
            "nearest.stopid",
            "nearest.distance_m",
            "nearest.stopid = laststopid AS agrees",
        )
    )


def off_route_reports(
    reports: DataFrame,
    route_stops: DataFrame,
    stops: DataFrame,
    tolerance_m: float = 100,
) -> DataFrame:
    """Return reports more than ``tolerance_m`` from their route, indicating detours, wrong logins or bad GPS fixes.

    A route's geometry is the polyline through its stops with known coordinates; routes without one are
    skipped. An anti join discards most reports at the first segment within tolerance, so only the few
    off-route reports are measured against their entire route and shuffled.
    """
    segments = route_segments(route_stops, stops).select(
        "routeid", "from_lat", "from_lng", "to_lat", "to_lng"
    )
    estimated_segment_count = route_stops.count()
    _, distance = project_on_segment()
    positions = _active_reports_with_position(reports, "routeid")
    off_route = lookup_join(
        positions,
        segments,
        ["routeid"],
        "left_anti",
        estimated_segment_count,
        distance <= tolerance_m,
    )
    return (
        lookup_join(off_route, segments, ["routeid"], "inner", estimated_segment_count)
        .groupBy("received_at", "id", "lastupdate", "routeid")
        .agg(F.min(distance).alias("distance_m"))
    )


def vehicle_daily_distance(
    reports: DataFrame, max_gap_ms: int = TRACKING_GAP_MS
) -> DataFrame:
    """Compute in-service distance and mean speed per vehicle and date, for maintenance and mileage reporting.

    A step connects two consecutive valid positions and is attributed to the date of the later one. Steps that
    exceed ``max_gap_ms`` or the maximum plausible speed are rejected, excluding reporting gaps and GPS jumps.
    """
    neighbours = NeighbourSpec(previous=["lastupdate", "lat", "lng"])
    steps = build_vehicle_track(
        reports, is_active() & valid_position(), ["lat", "lng"], neighbours
    ).select(
        "id",
        utc_date("lastupdate").alias("event_date"),
        expr("lastupdate - previous_lastupdate AS step_ms"),
        great_circle_m("previous_lat", "previous_lng", "lat", "lng").alias("step_m"),
    )
    is_plausible_sql = f"step_ms <= {max_gap_ms} AND step_m * {SECOND_MS} <= {MAX_SPEED_M_PER_S} * step_ms"
    return (
        drop_null_rows(steps, "step_ms")
        .withColumn("accepted", expr(is_plausible_sql))
        .groupBy("id", "event_date")
        .agg(
            expr("count_if(accepted) AS accepted_steps"),
            expr("count_if(NOT accepted) AS rejected_steps"),
            expr("sum(if(accepted, step_m, 0)) AS distance_m"),
            expr("sum(if(accepted, step_ms, 0)) AS tracked_ms"),
        )
        .withColumn("mean_speed_kmh", expr("try_divide(3600 * distance_m, tracked_ms)"))
    )
