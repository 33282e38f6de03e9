"""Operated service analytics: assignments, trips, layovers, travel times, headways and transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from fleetlens.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    hour_of_day,
    utc_date,
)
from fleetlens.functions.geo import great_circle_m, valid_position
from fleetlens.operators import runs
from fleetlens.operators.arrivals import (
    ARRIVAL_MAX_GAP_MS,
    stop_arrivals,
    build_traversals,
)
from fleetlens.operators.filters import (
    TROLLEYBUS,
    active_vehicles,
    is_active,
    all_not_null,
)
from fleetlens.operators.joins import as_of_join, lookup_join
from fleetlens.operators.quantiles import cumulative_histogram, quantile
from fleetlens.operators.slices import SLICE_COL, with_row_number
from fleetlens.operators.timeline import VEHICLE_KEYS
from fleetlens.operators.tracks import (
    NeighbourSpec,
    build_active_track,
    build_vehicle_track,
    with_neighbours,
)
from fleetlens.sources.storage import materialize


def vehicle_assignment_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's line, duty and active status for point-in-time lookups.

    ``version`` starts at 1 for each vehicle. A version is valid from ``valid_from`` until the next one starts,
    regardless of reporting gaps, and the latest has a null ``valid_to``. Inactive reports are included, since
    becoming inactive starts a new version.
    """
    assignment_cols = ("lineid", "course", "active")
    neighbours = NeighbourSpec(previous=assignment_cols, following=["lastupdate"])
    periods = runs.collapse_runs(
        build_vehicle_track(
            reports.withColumn("active", is_active()),
            all_not_null(*assignment_cols),
            assignment_cols,
            neighbours,
        ),
        runs.differs_from_previous(*assignment_cols),
        valid_to=runs.value_at_end("next_lastupdate"),
        **{column: runs.value_at_start(column) for column in assignment_cols},
    )
    sliced_periods = materialize(periods).withColumn(
        SLICE_COL, floor_to("start_ms", HOUR_MS)
    )
    return with_row_number(
        sliced_periods, VEHICLE_KEYS, ["start_ms"], "version"
    ).selectExpr(
        "id",
        "version",
        *assignment_cols,
        "start_ms AS valid_from",
        "valid_to",
        "reports",
    )


def final_stop_arrivals(
    reports: DataFrame,
    stops: DataFrame,
    vtype: int = TROLLEYBUS,
    max_gap_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Return one row per final-stop visit for the given vehicle type, with the stop name and layover duration.

    Unlike Task 2, which lists every report from the final stop, this gives dispatchers one row per arrival.
    A visit ends when the vehicle reports another stop or the reporting gap exceeds ``max_gap_ms``. Stops
    missing from ``stops`` have a null name.
    """
    final_stop_reports = build_vehicle_track(
        reports.withColumn(
            "stopid", expr("if(laststopid = finalstopid, laststopid, NULL)")
        ),
        is_active()
        & all_not_null("laststopid", "finalstopid")
        & (col("vtype") == vtype),
        ["stopid", "delay"],
        NeighbourSpec(previous=["stopid"], within_ms=max_gap_ms),
    ).filter(all_not_null("stopid"))
    visits = runs.collapse_runs(
        final_stop_reports,
        runs.differs_from_previous("stopid"),
        stopid=runs.value_at_start("stopid"),
        arrival_delay=runs.value_at_start("delay"),
    )
    return visits.join(stops, "stopid", "left").selectExpr(
        "id",
        "start_ms AS arrived_ms",
        "stopid",
        "stop_name",
        "end_ms - start_ms AS layover_ms",
        "reports",
        "arrival_delay",
    )


def vehicle_trips(reports: DataFrame, max_gap_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Sessionize reports into trips, the unit of planning and billing, with their times, stop counts and delays.

    A trip is a run of reports with the same route and final stop and no gap longer than ``max_gap_ms``.
    ``start_delay`` and ``end_delay`` are its first and last non-null delays. A trip is ``completed`` if
    its last report is from the final stop.
    """
    trip_keys = ("routeid", "finalstopid")
    trips = runs.collapse_runs(
        build_active_track(
            reports,
            [*trip_keys, "laststopid"],
            ["delay"],
            NeighbourSpec(previous=trip_keys, within_ms=max_gap_ms),
        ),
        runs.differs_from_previous(*trip_keys),
        routeid=runs.value_at_start("routeid"),
        finalstopid=runs.value_at_start("finalstopid"),
        stops=runs.distinct_values("laststopid"),
        start_delay=runs.first_non_null("delay"),
        end_delay=runs.last_non_null("delay"),
        max_delay=runs.max_value("delay"),
        completed=runs.value_at_end(expr("laststopid = finalstopid")),
    )
    return trips.selectExpr(
        "id",
        "start_ms",
        "end_ms",
        *trip_keys,
        "reports",
        "bigint(size(stops)) AS stops_seen",
        "start_delay",
        "end_delay",
        "max_delay",
        "completed",
    )


def terminal_delay_recovery(
    reports: DataFrame, max_gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Measure the delay recovered during turnarounds per terminus and line, to find layovers that are too short.

    A turnaround is a report from the final stop followed by an en-route report within ``max_gap_ms``.
    ``late_arrivals`` counts those delayed in the first report, and ``still_late`` those delayed in both.
    Turnarounds are attributed to the arriving line.
    """
    flagged_reports = reports.withColumn(
        "at_terminus", expr("laststopid = finalstopid")
    )
    neighbours = NeighbourSpec(following=["at_terminus", "delay"], within_ms=max_gap_ms)
    return (
        build_active_track(
            flagged_reports,
            ["delay", "laststopid", "at_terminus"],
            ["lineid"],
            neighbours,
        )
        .filter("at_terminus AND NOT next_at_terminus")
        .groupBy(col("laststopid").alias("stopid"), "lineid")
        .agg(
            count("*").alias("turnarounds"),
            expr("count_if(delay > 0) AS late_arrivals"),
            expr("count_if(delay > 0 AND next_delay > 0) AS still_late"),
            expr("avg(delay - next_delay) AS mean_improvement"),
        )
    )


def segment_travel_times(reports: DataFrame) -> DataFrame:
    """Compute stop-to-stop travel times by hour of day, for realistic timetable planning.

    Returns the exact median and 90th percentile of arrival-to-arrival time across all dates, and the mean
    change in delay over the segment. Traversals are grouped by the hour of arrival at the first stop.
    """
    group_keys = ("from_stopid", "to_stopid", "hour_of_day")
    arrivals = stop_arrivals(reports, optional=["delay"])
    traversals = build_traversals(arrivals, "delay").withColumn(
        "hour_of_day", hour_of_day("departed_ms")
    )
    delay_gain_aggs = (
        expr("sum(delay - previous_delay) AS gain"),
        expr("count(delay - previous_delay) AS gains"),
    )
    return (
        cumulative_histogram(traversals, group_keys, "travel_ms", *delay_gain_aggs)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("traversals"),
            quantile("travel_ms", 50).alias("median_ms"),
            quantile("travel_ms", 90).alias("p90_ms"),
            expr("try_divide(sum(gain), sum(gains)) AS mean_delay_gain"),
        )
    )


def stop_dwell_times(
    reports: DataFrame, stops: DataFrame, radius_m: float = 30
) -> DataFrame:
    """Compute dwell times per stop and hour of day, to show where boarding causes delays.

    A stop visit is a run of reports, at most a minute apart, within ``radius_m`` of the reported stop.
    Dwell time is measured from its first report to its last, so it is underestimated by up to two reporting
    intervals. Layovers at the final stop are excluded. Quantiles are exact, in whole seconds.
    """
    stop_locations = stops.filter(valid_position()).selectExpr(
        "stopid AS laststopid", "lat AS stop_lat", "lng AS stop_lng"
    )
    is_at_stop = (
        great_circle_m("lat", "lng", "stop_lat", "stop_lng") <= radius_m
    ) & expr("laststopid != finalstopid")
    enriched_reports = lookup_join(reports, stop_locations, ["laststopid"], "left")
    at_stop_reports = build_vehicle_track(
        enriched_reports.withColumn("stopid", when(is_at_stop, col("laststopid"))),
        is_active() & valid_position() & all_not_null("laststopid", "finalstopid"),
        ["stopid"],
        NeighbourSpec(previous=["stopid"], within_ms=ARRIVAL_MAX_GAP_MS),
    ).filter(all_not_null("stopid"))
    visits = runs.collapse_runs(
        at_stop_reports,
        runs.differs_from_previous("stopid"),
        stopid=runs.value_at_start("stopid"),
    ).select(
        "stopid",
        hour_of_day("start_ms").alias("hour_of_day"),
        expr("(end_ms - start_ms) div 1000 AS dwell_s"),
    )
    group_keys = ("stopid", "hour_of_day")
    return (
        cumulative_histogram(visits, group_keys, "dwell_s")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("calls"),
            quantile("dwell_s", 50).alias("median_s"),
            quantile("dwell_s", 90).alias("p90_s"),
            F.max("dwell_s").alias("max_s"),
        )
    )


def stop_headways(
    reports: DataFrame,
    bunching_threshold_ms: int = MINUTE_MS,
    max_headway_ms: int = HOUR_MS,
) -> DataFrame:
    """Compute headway statistics and expected passenger wait time per route, stop and date.

    A headway is the time between consecutive arrivals. Those above ``max_headway_ms`` are treated as service
    breaks and excluded. ``expected_wait_ms`` is the mean wait of a passenger arriving at a random time, which
    increases with bunching. Arrivals with the same timestamp are pre-aggregated; all but one of them count
    as zero headways.
    """
    group_keys = ("routeid", "stopid", "event_date")
    arrival_times = (
        stop_arrivals(reports, ["routeid"])
        .groupBy(
            "routeid",
            "stopid",
            utc_date("lastupdate").alias("event_date"),
            "lastupdate",
        )
        .agg(expr("count(*) - 1 AS ties"))
    )
    return (
        with_neighbours(
            arrival_times,
            NeighbourSpec(previous=["lastupdate"], within_ms=max_headway_ms),
            group_keys,
        )
        .withColumn("headway", expr("lastupdate - previous_lastupdate"))
        .filter("headway IS NOT NULL OR ties > 0")
        .groupBy(*group_keys)
        .agg(
            expr("count(headway) + sum(ties) AS headways"),
            expr(f"count_if(headway < {bunching_threshold_ms}) + sum(ties) AS bunched"),
            expr("coalesce(sum(headway), 0) / (count(headway) + sum(ties)) AS mean_ms"),
            expr("coalesce(max(headway), 0) AS max_ms"),
            expr("sum(headway * headway) / (2 * sum(headway)) AS expected_wait_ms"),
        )
    )


def skipped_stops(reports: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Find route stops that vehicles passed without reporting, which indicates closures or reference data errors.

    For two reports at most a minute apart, every route stop between their stops counts as skipped. A stop
    served twice on a route uses its first position. Identical transitions are aggregated before being
    exploded into skipped stops.
    """
    numbered_stops = route_stops.withColumn(
        "place", row_number().over(Window.partitionBy("routeid").orderBy("stop_seq"))
    )
    first_positions = numbered_stops.groupBy("routeid", "stopid").agg(
        F.min("place").alias("place")
    )
    route_stop_cols = ("routeid", "laststopid")
    transitions = (
        build_active_track(
            reports,
            route_stop_cols,
            neighbours=NeighbourSpec(
                previous=route_stop_cols, within_ms=ARRIVAL_MAX_GAP_MS
            ),
        )
        .filter("routeid = previous_routeid AND laststopid != previous_laststopid")
        .groupBy("routeid", "previous_laststopid", "laststopid", "id")
        .count()
    )
    return (
        transitions.join(
            first_positions.toDF("routeid", "previous_laststopid", "from_place"),
            ["routeid", "previous_laststopid"],
        )
        .join(
            first_positions.toDF("routeid", "laststopid", "to_place"),
            ["routeid", "laststopid"],
        )
        .filter("to_place > from_place + 1")
        .selectExpr(
            "routeid",
            "id",
            "count",
            "explode(sequence(from_place + 1, to_place - 1)) AS place",
        )
        .groupBy("routeid", "place")
        .agg(F.sum("count").alias("skips"), count_distinct("id").alias("vehicles"))
        .join(numbered_stops, ["routeid", "place"])
        .select("routeid", "stop_seq", "stopid", "skips", "vehicles")
    )


def transfer_waits(reports: DataFrame, max_wait_ms: int = 15 * MINUTE_MS) -> DataFrame:
    """Compute observed transfer wait times for each stop and ordered pair of lines.

    An arrival connects to the other line's next arrival at the stop if it occurs within ``max_wait_ms``.
    The ratio of ``connections`` to ``arrivals`` is the transfer success rate.

    To avoid a pairwise self-join, each arrival is as-of joined to the next arrival of every line serving its
    stop around that time, so the cost scales with the number of connections.
    """
    arrivals = materialize(
        stop_arrivals(reports, ["lineid"])
        .groupBy("stopid", "lineid", "lastupdate")
        .agg(count("*").alias("vehicles"))
    )
    time_bucket = floor_to("lastupdate", max_wait_ms)
    outbound = arrivals.selectExpr("stopid", "lineid AS to_lineid", "lastupdate")
    available_lines = outbound.select(
        "stopid",
        "to_lineid",
        explode(array(time_bucket, time_bucket - max_wait_ms)).alias("period"),
    )
    inbound = arrivals.withColumnRenamed("lineid", "from_lineid")
    candidate_transfers = (
        inbound.withColumn("period", time_bucket)
        .join(available_lines.distinct(), ["stopid", "period"])
        .filter("from_lineid != to_lineid")
    )
    connections = (
        as_of_join(
            candidate_transfers,
            outbound,
            ["stopid", "to_lineid"],
            max_wait_ms,
            forward=True,
        )
        .withColumn("wait_ms", expr("match.lastupdate - lastupdate"))
        .filter("wait_ms IS NOT NULL")
        .groupBy("stopid", "from_lineid", "to_lineid")
        .agg(
            F.sum("vehicles").alias("connections"),
            expr("sum(wait_ms * vehicles) / sum(vehicles) AS mean_wait_ms"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
    arrival_counts = inbound.groupBy("stopid", "from_lineid").agg(
        F.sum("vehicles").alias("arrivals")
    )
    return connections.join(arrival_counts, ["stopid", "from_lineid"]).select(
        "stopid",
        "from_lineid",
        "to_lineid",
        "arrivals",
        "connections",
        "mean_wait_ms",
        "max_wait_ms",
    )


def peak_vehicles_in_service(
    reports: DataFrame, presence_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the peak number of concurrently active vehicles per line and date, i.e. the required fleet size.

    ``peak_ms`` is when the peak was first reached, and ``vehicle_ms`` is the total in-service time across
    all vehicles.

    A vehicle counts as in service for ``presence_ms`` after each report, so its reports within a time bucket
    of that length collapse into one interval. Intervals are split at hour boundaries so that the sweep line
    can run independently for each line and hour.
    """
    partition_keys = ("lineid", "hour")
    previous_end_ms = lag("end_ms").over(
        Window.partitionBy(*partition_keys, "id").orderBy("start_ms")
    )
    hours = sequence(
        floor_to("start_ms", HOUR_MS),
        floor_to(col("end_ms") - 1, HOUR_MS),
        lit(HOUR_MS),
    )
    intervals = (
        active_vehicles(reports, "id", "lastupdate", "lineid")
        .groupBy("lineid", "id", floor_to("lastupdate", presence_ms))
        .agg(
            F.min("lastupdate").alias("start_ms"),
            (F.max("lastupdate") + presence_ms).alias("end_ms"),
        )
        .withColumn("hour", explode(hours))
        .select(
            *partition_keys,
            greatest("start_ms", "hour", previous_end_ms).alias("start_ms"),
            least("end_ms", col("hour") + HOUR_MS).alias("end_ms"),
        )
        .filter("start_ms < end_ms")
    )
    boundary_events_expr = "stack(2, start_ms, 1, end_ms - start_ms, end_ms, -1, 0L) AS (ms, change, added_ms)"
    return (
        intervals.selectExpr(*partition_keys, boundary_events_expr)
        .groupBy(*partition_keys, "ms")
        .agg(F.sum("change").alias("change"), F.sum("added_ms").alias("added_ms"))
        .withColumn(
            "in_service",
            F.sum("change").over(Window.partitionBy(*partition_keys).orderBy("ms")),
        )
        .groupBy("lineid", utc_date("hour").alias("event_date"))
        .agg(
            F.max("in_service").alias("peak_vehicles"),
            expr("min(struct(-in_service, ms)).ms AS peak_ms"),
            F.sum("added_ms").alias("vehicle_ms"),
        )
    )
