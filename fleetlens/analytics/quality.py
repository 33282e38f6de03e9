"""Data quality checks for the feed: completeness, latency, outages, conflicting reports and invalid values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    lag,
    least,
    lit,
    when,
)

from fleetlens.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    epoch_micros,
    epoch_millis,
    floor_to,
    utc_date,
)
from fleetlens.functions.geo import great_circle_m, valid_position
from fleetlens.operators.delays import SLIDE_MS, SLIDING_WINDOW_MS
from fleetlens.operators.filters import active_vehicles, drop_null_rows
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.quantiles import (
    cumulative_histogram,
    quantile,
    wide_cumulative_histogram,
)
from fleetlens.operators.slices import SLICE_COL, with_cross_slice_columns
from fleetlens.operators.timeline import slice_by_vehicle, with_max_event_time
from fleetlens.operators.tracks import (
    NeighbourSpec,
    build_active_track,
    with_neighbours,
)
from fleetlens.schema import REPORT_FIELDS, REPORT_TYPES
from fleetlens.sources.storage import materialize
from fleetlens.streaming.event_time import LATENESS_MS

MAX_SPEED_M_PER_S = 40
POSITION_TOLERANCE_M = 200

# Gap range that counts as a dropout. Shorter gaps are normal; longer ones are breaks between shifts.
DROPOUT_MS = (MINUTE_MS, 30 * MINUTE_MS)


def field_completeness(reports: DataFrame) -> DataFrame:
    """Count null and blank values per ingestion date and report field, to detect changes in the feed.

    Includes inactive and duplicate reports. A string is blank if it is empty or all spaces.
    ``vehicles_affected`` distinguishes a faulty device from an upstream change. All fields are aggregated in
    a single pass, and only the daily totals are unpivoted to one row per field.
    """
    blank_conditions = {
        field: f"trim({field}) = ''" if data_type == "string" else "false"
        for field, data_type in REPORT_TYPES.items()
    }
    per_vehicle = reports.groupBy(
        expr("date(received_at) AS received_date"), col("id").alias("vehicle")
    ).agg(
        count("*").alias("reports"),
        *(
            expr(f"count_if({field} IS NULL) AS null_{field}")
            for field in REPORT_FIELDS
        ),
        *(
            expr(f"count_if({blank_conditions[field]}) AS blank_{field}")
            for field in REPORT_FIELDS
        ),
    )
    profiles_sql = ", ".join(
        f"struct('{field}' AS field, sum(reports) AS reports, sum(null_{field}) AS null_count, "
        f"sum(blank_{field}) AS blank_count, count_if(null_{field} > 0 AND vehicle IS NOT NULL) AS vehicles_affected)"
        for field in REPORT_FIELDS
    )
    per_date = per_vehicle.groupBy("received_date").agg(
        expr(f"array({profiles_sql}) AS profiles")
    )
    return per_date.select("received_date", inline("profiles"))


def feed_latency_by_hour(reports: DataFrame) -> DataFrame:
    """Compute exact quantiles of the latency from vehicle to landing directory, per ingestion hour.

    Negative or extreme latencies caused by clock skew are included. ``over_20s`` counts reports whose latency
    exceeds the streaming tasks' allowed lateness.
    """
    received_ms = epoch_millis("received_at")
    latencies = drop_null_rows(reports, "lastupdate").select(
        floor_to(received_ms, HOUR_MS).alias("hour_start"),
        (received_ms - col("lastupdate")).alias("latency"),
    )
    return (
        wide_cumulative_histogram(latencies, ["hour_start"], "latency")
        .groupBy("hour_start")
        .agg(
            F.sum("frequency").alias("reports"),
            F.min("latency").alias("min_ms"),
            *(
                quantile("latency", percentile).alias(f"p{percentile}_ms")
                for percentile in (50, 95, 99)
            ),
            F.max("latency").alias("max_ms"),
            expr(f"sum(if(latency > {LATENESS_MS}, frequency, 0)) AS over_20s"),
        )
    )


def lateness_allowance_audit(
    reports: DataFrame, watermark_delays_s: Sequence[int] = (0, 5, 10, 20, 40, 60, 300)
) -> DataFrame:
    """Count late reports and affected vehicles per ingestion date for each candidate watermark delay.

    An active report is late if it trails the maximum event time received before it by more than the
    watermark delay. A longer delay drops fewer reports but increases the latency of all streaming results.
    """
    active_reports = active_vehicles(reports, "lastupdate").select(
        "id", "lastupdate", "received_at"
    )
    per_vehicle = (
        with_max_event_time(active_reports)
        .groupBy(expr("date(received_at) AS received_date"), "id")
        .agg(
            count("*").alias("reports"),
            *(
                expr(
                    f"count_if(newest_seen - lastupdate > {s * SECOND_MS}) AS late_{s}"
                )
                for s in watermark_delays_s
            ),
        )
    )
    late_counts_sql = ", ".join(
        f"struct({s} AS allowance_s, sum(reports) AS reports, sum(late_{s}) AS late_reports, "
        f"count_if(late_{s} > 0 AND id IS NOT NULL) AS late_vehicles)"
        for s in watermark_delays_s
    )
    per_date = per_vehicle.groupBy("received_date").agg(
        expr(f"array({late_counts_sql}) AS verdicts")
    )
    return per_date.select("received_date", inline("verdicts"))


def late_reports(reports: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Return active reports that arrived behind the watermark, which streaming tasks drop silently.

    ``lag_ms`` is how far the report trails the maximum event time received before it, and always exceeds
    ``lateness_ms``. ``missed_windows`` counts the 3-minute sliding windows (0 to 18) that task 4 had closed
    without it. Task 4 reads only delayed reports, so only those advance its watermark. Duplicates are kept.
    """
    active_reports = active_vehicles(reports, "lastupdate").select(
        "received_at", "id", "lastupdate", "delay"
    )
    is_delayed = col("delay") > 0
    behind_watermark_ms = (
        col("newest_delayed") - lateness_ms - floor_to("lastupdate", SLIDE_MS)
    )
    closed_windows = least(
        floor(behind_watermark_ms / SLIDE_MS), lit(SLIDING_WINDOW_MS // SLIDE_MS)
    )
    missed_windows = (
        when(is_delayed & (closed_windows > 0), closed_windows)
        .otherwise(0)
        .alias("missed_windows")
    )
    return (
        with_max_event_time(
            active_reports, newest_delayed=when(is_delayed, col("lastupdate"))
        )
        .select(
            "received_at",
            "id",
            "lastupdate",
            expr("newest_seen - lastupdate AS lag_ms"),
            missed_windows,
        )
        .filter(col("lag_ms") > lateness_ms)
    )


def feed_interruptions(
    messages: DataFrame, min_gap_ms: int = MINUTE_MS, burst_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Find feed outages, such as lost connections: gaps over ``min_gap_ms`` between ``received_at`` values.

    ``messages_after`` counts messages in the ``burst_ms`` after an outage; a burst means the source caught up
    on its backlog. An outage cannot fit inside a time bucket of ``min_gap_ms``, so only the first and last
    timestamps of each bucket need to be sorted.
    """
    burst_us = burst_ms * 1000
    timestamps = messages.select(
        "received_at", epoch_micros("received_at").alias("at_us")
    )
    bucket_bounds = (
        timestamps.groupBy(floor_to("at_us", min_gap_ms * 1000).alias("stretch"))
        .agg(
            F.min("received_at").alias("silent_until"),
            F.max("received_at").alias("last"),
        )
        .withColumn(SLICE_COL, floor_to("stretch", DAY_MS * 1000))
    )
    outages = materialize(
        with_cross_slice_columns(
            bucket_bounds,
            (),
            ["stretch"],
            lambda window: {"silent_from": lag("last").over(window)},
            before=1,
        )
        .select(
            "silent_from",
            "silent_until",
            epoch_micros("silent_until").alias("until_us"),
        )
        .withColumn("silence_us", col("until_us") - epoch_micros("silent_from"))
        .filter(col("silence_us") > min_gap_ms * 1000)
    )
    first_bucket = floor_to("until_us", burst_us)
    burst_buckets = outages.withColumn(
        "bucket", explode(array(first_bucket, first_bucket + burst_us))
    )
    return (
        lookup_join(
            timestamps.withColumn("bucket", floor_to("at_us", burst_us)),
            burst_buckets,
            ["bucket"],
        )
        .filter(f"at_us >= until_us AND at_us < until_us + {burst_us}")
        .groupBy("silent_from", "silent_until", "silence_us")
        .agg(count_distinct("at_us").alias("messages_after"))
    )


def vehicle_cadence(reports: DataFrame, long_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Compute reporting interval statistics per vehicle and date (the daily version of task 5).

    ``reports`` includes duplicates, while ``instants`` counts distinct timestamps. Quantiles of the gaps
    between those timestamps are exact, and ``long_gaps`` counts gaps above ``long_gap_ms``. A date's gaps sum
    to less than a day, which bounds each histogram at about 13,000 distinct values.
    """
    group_keys = ("id", "event_date")
    timestamps = slice_by_vehicle(active_vehicles(reports), ["lastupdate"]).withColumn(
        "event_date", utc_date("lastupdate")
    )

    def compute_time_delta(window: WindowSpec) -> dict[str, Column]:
        return {"step": col("lastupdate") - lag("lastupdate").over(window)}

    time_deltas = with_cross_slice_columns(
        timestamps, group_keys, ["lastupdate"], compute_time_delta, before=1
    )
    gaps = time_deltas.withColumn("gap", expr("nullif(step, 0)"))
    return (
        cumulative_histogram(gaps, group_keys, "gap", count("*").alias("reports"))
        .groupBy(*group_keys)
        .agg(
            F.sum("reports").alias("reports"),
            (F.sum("frequency") + 1).alias("instants"),
            F.min("gap").alias("min_gap_ms"),
            quantile("gap", 50).alias("median_gap_ms"),
            quantile("gap", 95).alias("p95_gap_ms"),
            F.max("gap").alias("max_gap_ms"),
            expr(f"sum(if(gap > {long_gap_ms}, frequency, 0)) AS long_gaps"),
        )
    )


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Find (``id``, ``lastupdate``) keys with conflicting reports, which make results depend on arrival order.

    ``versions`` counts the distinct reports and ``differing_fields`` lists the fields that differ, treating
    null as a distinct value. Both aggregations combine map-side before the shuffle, so a hot key caused by
    a resend loop or a stuck clock produces only one row per task.
    """
    compared_fields = sorted(set(REPORT_FIELDS) - {"id", "lastupdate"})
    differing_fields_sql = ", ".join(
        f"if(min({field}) != max({field}) OR count({field}) NOT IN (0, count(*)), '{field}', NULL)"
        for field in compared_fields
    )
    return (
        drop_null_rows(reports, "id", "lastupdate")
        .groupBy(*REPORT_FIELDS)
        .count()
        .groupBy("id", "lastupdate")
        .agg(
            F.sum("count").alias("reports"),
            count("*").alias("versions"),
            expr(f"concat_ws(',', {differing_fields_sql}) AS differing_fields"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
        )
        .filter("versions > 1")
    )


def exceeds_max_speed(neighbour_prefix: str) -> Column:
    """Check whether the distance to a track's ``previous`` or ``next`` position implies an implausible speed."""
    distance = great_circle_m(
        "lat", "lng", f"{neighbour_prefix}_lat", f"{neighbour_prefix}_lng"
    )
    elapsed_s = expr(f"abs({neighbour_prefix}_lastupdate - lastupdate) / {SECOND_MS}")
    return distance > POSITION_TOLERANCE_M + MAX_SPEED_M_PER_S * elapsed_s


def position_spikes(reports: DataFrame) -> DataFrame:
    """Return invalid positions and GPS outliers, each labelled with a ``reason``.

    A position that is out of range or at (0, 0) is ``invalid``. A valid position is a ``spike`` if
    :func:`exceeds_max_speed` is true for both the previous and the next valid position.
    """
    point_cols = ("lastupdate", "lat", "lng")
    track = build_active_track(reports, ["lat", "lng"])
    valid_track = with_neighbours(
        track.filter(valid_position()),
        NeighbourSpec(previous=point_cols, following=point_cols),
    )
    spikes = valid_track.filter(
        exceeds_max_speed("previous") & exceeds_max_speed("next")
    ).selectExpr("id", *point_cols, "'spike' AS reason")
    return spikes.unionByName(
        track.filter(~valid_position()).selectExpr(
            "id", *point_cols, "'invalid' AS reason"
        )
    )


def unknown_references(
    reports: DataFrame, stops: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Find reported stop and route ids missing from the reference tables, to help keep those tables up to date.

    Returns one row per ``field`` and unknown id, with report and vehicle counts and the first and last time
    it was received.
    """
    known_ids = stops.selectExpr(
        "explode(array('laststopid', 'finalstopid')) AS field", "stopid AS value"
    ).unionByName(route_stops.selectExpr("'routeid' AS field", "routeid AS value"))
    reported_ids = reports.unpivot(
        ["id", "received_at"],
        ["laststopid", "finalstopid", "routeid"],
        "field",
        "value",
    )
    return (
        lookup_join(
            drop_null_rows(reported_ids, "value"),
            known_ids,
            ["field", "value"],
            "left_anti",
        )
        .groupBy("field", col("value").alias("unknown_id"))
        .agg(
            count("*").alias("reports"),
            count_distinct("id").alias("vehicles"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
