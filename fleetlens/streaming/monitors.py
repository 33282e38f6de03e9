"""Live monitors and alerts for the control room.

Each takes a stream of unfiltered reports and accepts data up to ``lateness_ms`` late. To avoid skew from a
high-volume vehicle, state is either keyed by time window as well as vehicle, or merged before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    struct,
)

from fleetlens.functions.clock import MINUTE_MS, SECOND_MS
from fleetlens.operators.filters import active_vehicles, is_active, drop_null_rows
from fleetlens.operators.spatial import inside_area, join_areas
from fleetlens.operators.timeline import ARRIVAL_ORDER, newest_reports
from fleetlens.operators.tracks import (
    NeighbourSpec,
    last_received_aggs,
    with_neighbours,
)
from fleetlens.schema import REPORT_FIELDS, REPORT_TYPES, report_schema
from fleetlens.session import register_module_by_value
from fleetlens.streaming.event_time import (
    END_OF_TIME_MS,
    LATENESS_MS,
    SHIFTED_TIME_COL,
    event_window,
    window_bound,
    with_event_time,
)
from fleetlens.streaming.runtime import Flow, MicroBatchStep
from fleetlens.streaming.tasks import stream_delay_extremes

register_module_by_value(__name__)

PULSE_MS = 10 * SECOND_MS

# Session windows are keyed only by vehicle. Merge them before the shuffle so a hot key does not overload one task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# When advancing the watermark emits no output, state eviction can wait for the next non-empty micro-batch.
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def fleet_pulse(
    reports: DataFrame, ticks: DataFrame | None = None, lateness_ms: int = LATENESS_MS
) -> Flow:
    """Count reports, reporting vehicles, delayed vehicles and vehicles at their final stop per 10 s window.

    Streaming does not support distinct counts, so this aggregates per vehicle first and then per window.
    """
    flagged = active_vehicles(reports).selectExpr(
        "*", "delay > 0 AS delayed", "laststopid = finalstopid AS arrived"
    )
    return Flow(
        with_event_time(flagged, lateness_ms, ticks)
        .groupBy(event_window(PULSE_MS), SHIFTED_TIME_COL, "id")
        .agg(
            count("*").alias("reports"),
            *(bool_or(flag).alias(flag) for flag in ("delayed", "arrived")),
        )
        .groupBy("window", SHIFTED_TIME_COL)
        .agg(
            F.sum("reports").alias("reports"),
            count("id").alias("vehicles"),
            expr("count_if(delayed AND id IS NOT NULL) AS delayed_vehicles"),
            expr("count_if(arrived AND id IS NOT NULL) AS at_final_stop"),
        )
        .select(
            window_bound("start"),
            "reports",
            "vehicles",
            "delayed_vehicles",
            "at_final_stop",
        )
    )


def line_delay_extremes(
    reports: DataFrame, ticks: DataFrame | None = None, lateness_ms: int = LATENESS_MS
) -> Flow:
    """Compute each line's min and max delay over a 3-minute window sliding every 10 s (task 4, per line)."""
    per_line = stream_delay_extremes(
        active_vehicles(reports), ticks, lateness_ms=lateness_ms, by=("lineid",)
    )
    return Flow(per_line.rows.drop("window_end"))


def deduplicate_reports(
    reports: DataFrame, ticks: DataFrame | None = None, lateness_ms: int = LATENESS_MS
) -> Flow:
    """Emit the first occurrence of each timestamped report, so duplicates cannot inflate counts or create zero gaps.

    A duplicate shares its original's ``lastupdate``, so it either matches existing state or is behind the
    watermark. It is dropped however late it arrives, even though state covers only the last few seconds.
    """
    # The state store compares keys as bytes. Adding zero normalizes -0.0 to 0.0.
    normalized_doubles = {
        field: col(field) + 0.0
        for field, dtype in REPORT_TYPES.items()
        if dtype == "double"
    }
    normalized = reports.drop("received_at").withColumns(normalized_doubles)
    watermarked = with_event_time(
        normalized.mapInArrow(_deduplicate_within_partition, normalized.schema),
        lateness_ms,
        ticks,
    )
    deduplicated = (
        watermarked.select(*REPORT_FIELDS, event_window(PULSE_MS))
        .dropDuplicates()
        .drop("window")
    )
    return Flow(deduplicated, settings=_NO_EMPTY_BATCHES_CONF)


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch up front, as streaming ``dropDuplicates`` shuffles all copies to one task."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def area_crossings(
    reports: DataFrame,
    areas: DataFrame,
    ticks: DataFrame | None = None,
    lateness_ms: int = LATENESS_MS,
) -> Flow:
    """Emit an ``enter`` or ``exit`` event when a vehicle crosses an area boundary between consecutive reports.

    Positions are buffered until their window closes, so they are ordered and corrections can replace them.
    Each vehicle's last position is kept as state. A vehicle starts outside every area.
    """
    positions = (
        with_event_time(
            active_vehicles(reports, "id", "lat", "lng"), lateness_ms, ticks
        )
        .groupBy(event_window(PULSE_MS), "id", "lastupdate")
        .agg(*last_received_aggs("lat", "lng"))
        .drop("window")
    )

    def process_batch(
        batch: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        track = batch.withColumn("is_new", lit(True)).unionByName(
            state, allowMissingColumns=True
        )
        segments = with_neighbours(
            track, NeighbourSpec(previous=["lat", "lng"])
        ).filter("is_new")
        return _detect_crossings(segments, areas), newest_reports(
            track, 1, ["lastupdate"]
        ).select(*batch.columns)

    result_schema = "area_id bigint, id string, lastupdate bigint, crossing string, lat double, lng double"
    return Flow(
        positions,
        MicroBatchStep(process_batch, result_schema, report_schema(*positions.columns)),
    )


def _detect_crossings(segments: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``enter`` for areas containing only a segment's end, and ``exit`` for those containing only its start."""
    endpoints = segments.filter(
        "NOT (lat <=> previous_lat AND lng <=> previous_lng)"
    ).selectExpr(
        "id",
        "lastupdate",
        "struct(lat, lng) AS reported",
        """stack(2, 'enter', lat, lng, previous_lat, previous_lng, 'exit', previous_lat, previous_lng, lat, lng)
           AS (crossing, lat, lng, other_lat, other_lng)""",
    )
    return (
        join_areas(drop_null_rows(endpoints, "lat"), areas)
        .filter(col("other_lat").isNull() | ~inside_area("other_lat", "other_lng"))
        .select("area_id", "id", "lastupdate", "crossing", "reported.*")
    )


def silent_vehicle_alerts(
    reports: DataFrame,
    ticks: DataFrame | None = None,
    lateness_ms: int = LATENESS_MS,
    silence_ms: int = MINUTE_MS,
) -> Flow:
    """Emit an alert with the last report of any in-service vehicle that is silent for more than ``silence_ms``.

    Silence is detected when a session window closes, so the alert fires as other vehicles advance the
    watermark. When draining this flow, advance event time only to :func:`final_silence_tick_ms`;
    going further would raise false alerts just because the feed has ended.
    """
    detail_cols = ("lineid", "laststopid", "lat", "lng")
    heartbeats = _filter_heartbeats(reports).withColumn("active", is_active())
    # Add one microsecond so that a gap of exactly silence_ms does not trigger an alert.
    session_window = F.session_window(
        "event_time", f"{silence_ms * 1000 + 1} microseconds"
    )
    return Flow(
        with_event_time(heartbeats, lateness_ms, ticks)
        .groupBy("id", SHIFTED_TIME_COL, session_window)
        .agg(F.max(struct(*ARRIVAL_ORDER, "active", *detail_cols)).alias("last"))
        .filter("last.active")
        .selectExpr(
            "id",
            "last.lastupdate AS last_seen_ms",
            *(f"last.{column}" for column in detail_cols),
        ),
        settings=_LOCAL_SESSION_MERGE_CONF,
    )


def final_silence_tick_ms(reports: DataFrame, lateness_ms: int = LATENESS_MS) -> int:
    """Return the tick that advances the :func:`silent_vehicle_alerts` watermark to a finished feed's last report."""
    last_heartbeat_ms = (
        _filter_heartbeats(reports).agg(F.max("lastupdate")).first()[0] or 0
    )
    return min(last_heartbeat_ms + lateness_ms, END_OF_TIME_MS)


def _filter_heartbeats(reports: DataFrame) -> DataFrame:
    return drop_null_rows(reports, "id", "lastupdate", "isinactive")


def service_sessions(
    reports: DataFrame,
    ticks: DataFrame | None = None,
    lateness_ms: int = LATENESS_MS,
    max_gap_ms: int = 5 * MINUTE_MS,
) -> Flow:
    """Emit each service session with its line count and max delay, once a gap longer than ``max_gap_ms`` ends it.

    Inactive reports are ignored, so a short run of them does not split a session.
    """
    return Flow(
        with_event_time(active_vehicles(reports, "id"), lateness_ms, ticks)
        .groupBy(
            "id",
            SHIFTED_TIME_COL,
            F.session_window("event_time", f"{max_gap_ms * 1000 + 1} microseconds"),
        )
        .agg(
            F.min("lastupdate").alias("start_ms"),
            F.max("lastupdate").alias("end_ms"),
            count("*").alias("reports"),
            size(collect_set("lineid")).cast("bigint").alias("lines_served"),
            F.max("delay").alias("max_delay"),
        )
        .drop("session_window", SHIFTED_TIME_COL),
        settings=_LOCAL_SESSION_MERGE_CONF,
    )


def bunching_alerts(
    reports: DataFrame, ticks: DataFrame | None = None, lateness_ms: int = LATENESS_MS
) -> Flow:
    """Emit an alert for each 10 s window in which multiple vehicles on a route report the same last stop.

    The alert identifies the most delayed vehicle so that the others can be held back. Vehicles at their
    final stop are excluded.
    """
    segment_keys = ("routeid", "laststopid")
    en_route = active_vehicles(reports, "id", "routeid").filter(
        "laststopid != finalstopid"
    )
    return Flow(
        with_event_time(en_route, lateness_ms, ticks)
        .groupBy(event_window(PULSE_MS), SHIFTED_TIME_COL, *segment_keys, "id")
        .agg(F.max("delay").alias("delay"))
        .groupBy("window", SHIFTED_TIME_COL, *segment_keys)
        .agg(
            count("*").alias("vehicles"),
            F.max("delay").alias("max_delay"),
            expr(
                "min(if(delay IS NULL, NULL, struct(-delay, id))).id AS most_delayed_id"
            ),
        )
        .filter("vehicles > 1")
        .select(
            *segment_keys,
            window_bound("start"),
            "vehicles",
            "max_delay",
            "most_delayed_id",
        )
    )
