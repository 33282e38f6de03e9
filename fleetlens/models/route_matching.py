"""Infer a vehicle's actual route, and its progress along it, from its track.

This is map matching with a hidden Markov model (Newson and Krumm, 2009), with routes as the hidden
states. Spark averages each minute's reports per segment and scores them against nearby routes. The
most likely route sequence is then decoded from those emission scores, so a burst of reports adds
no work to the spatial join or the decoder.
"""

from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    collect_list,
    cos,
    count,
    degrees,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    radians,
    sin,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fleetlens.functions.clock import DAY_MS, MINUTE_MS, floor_to
from fleetlens.functions.geo import (
    METRES_PER_DEGREE,
    offset_m,
    project_on_segment,
    valid_position,
)
from fleetlens.operators.filters import is_active
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.slices import SLICE_COL, shuffle_partitions
from fleetlens.operators.spatial import join_areas, route_segments
from fleetlens.operators.tracks import build_vehicle_track
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize

register_module_by_value(__name__)

SEARCH_RADIUS_M = 150

# Route scores, in log-odds per minute. Geometry alone is sufficient; the reported route is the
# field being validated, so it only breaks ties between routes that share a street.
_ON_PATH_SCORE = 4.0
_WRONG_DIRECTION_SCORE = -6.0
_LAST_STOP_MATCH_SCORE = 1.0
_FINAL_STOP_MATCH_SCORE = 1.0
_FINAL_STOP_MISMATCH_SCORE = -2.5
_ROUTE_MATCH_SCORE = 0.5
_NO_ROUTE_SCORE = 2.0
_ROUTE_CHANGE_SCORE = -4.0

# After a reporting gap longer than this, a vehicle may change route without a penalty.
_MEMORY_MS = 15 * MINUTE_MS

_STEP_KEYS = ("id", "minute", "part")


def match_tracks_to_routes(
    reports: DataFrame, route_stops: DataFrame, stops: DataFrame
) -> DataFrame:
    """Match each valid position of an active vehicle to a ``routeid`` and a location on that route.

    ``stop_seq`` identifies the segment, ``progress_m`` is the distance along the route and ``offset_m``
    the distance from it. ``verdict`` indicates whether the reported route was ``confirmed``,
    ``corrected`` or, if missing, ``recovered``; it is ``unmatched`` if no listed route matches. The verdict
    applies to the whole run, while ``off_route`` flags individual positions that are far from the route.
    """
    final_stops = route_stops.groupBy("routeid").agg(
        max_by("stopid", "stop_seq").alias("route_end")
    )
    east, north = offset_m(
        "from_lat", "from_lng", "to_lat", "to_lng", at_lat="from_lat"
    )
    segments = materialize(
        route_segments(route_stops, stops)
        .join(final_stops, "routeid")
        .withColumn("heading", atan2(east, north))
    )
    scoring_columns = ["bearing", "routeid", "laststopid", "finalstopid"]
    # A minute in which the final stop changes, e.g. at a turnaround, is split into separate steps.
    step_columns = {
        "minute": floor_to("lastupdate", MINUTE_MS),
        "part": pmod(F.hash("finalstopid"), lit(256)),
    }
    track = materialize(
        build_vehicle_track(
            reports, is_active() & valid_position(), ["lat", "lng", *scoring_columns]
        )
        .drop(SLICE_COL)
        .withColumnRenamed("routeid", "reported_routeid")
        .withColumns(step_columns)
    )
    routes = (
        _compute_emission_scores(track, segments)
        .groupBy("id", floor_to("minute", DAY_MS))
        .applyInPandas(
            _viterbi_decode_routes, "id string, minute bigint, part int, routeid bigint"
        )
    )
    return _match_to_route_segments(
        track.join(routes, list(_STEP_KEYS), "left"), segments
    )


def _segment_match_score(distance_m: Column) -> Column:
    """Score how well a report matches the segment it is joined to. Missing fields contribute zero."""
    direction_mismatch = expr("greatest(-cos(radians(bearing) - heading), 0)")
    adjustments = (
        when(expr("bearing >= 0"), _WRONG_DIRECTION_SCORE * direction_mismatch),
        when(
            expr("laststopid = if(laststopid <=> finalstopid, to_stopid, from_stopid)"),
            _LAST_STOP_MATCH_SCORE,
        ),
        when(expr("finalstopid = route_end"), _FINAL_STOP_MATCH_SCORE),
        when(expr("finalstopid != route_end"), _FINAL_STOP_MISMATCH_SCORE),
    )
    return _ON_PATH_SCORE * (1 - (distance_m / SEARCH_RADIUS_M) ** 2) + sum(
        zeroifnull(term) for term in adjustments
    )


def _compute_emission_scores(track: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each step's start, reported route (``named``), candidate ``routes`` and their mean scores (``evidence``)."""
    lat_margin = SEARCH_RADIUS_M / METRES_PER_DEGREE
    lng_margin = lat_margin / expr("cos(radians(greatest(abs(from_lat), abs(to_lat))))")
    bounding_boxes = segments.withColumns(
        {
            "lat_min": least("from_lat", "to_lat") - lat_margin,
            "lat_max": greatest("from_lat", "to_lat") + lat_margin,
            "lng_min": least("from_lng", "to_lng") - lng_margin,
            "lng_max": greatest("from_lng", "to_lng") + lng_margin,
        }
    )
    _, distance_m = project_on_segment()
    step_positions = _aggregate_step_positions(track)
    candidates = (
        join_areas(step_positions, bounding_boxes, keep=segments.columns)
        .withColumn("distance_m", distance_m)
        .withColumn("fit", _segment_match_score(col("distance_m")) * col("reports"))
        .where("fit > 0")
        .groupBy(*_STEP_KEYS, "routeid", "start_ms")
        .agg(F.max("fit").alias("fit"))
        .groupBy(*_STEP_KEYS, "routeid")
        .agg(F.sum("fit").alias("fit"))
        .groupBy(*_STEP_KEYS)
        .agg(sort_array(collect_list(struct("routeid", "fit"))).alias("near"))
    )
    steps = step_positions.groupBy(*_STEP_KEYS).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("named").alias("named"),
        F.sum("reports").alias("reports"),
    )
    return steps.join(candidates, list(_STEP_KEYS), "left").selectExpr(
        *_STEP_KEYS,
        "start_ms",
        "named",
        "coalesce(near.routeid, array()) AS routes",
        "coalesce(transform(near.fit, fit -> fit / reports), array()) AS evidence",
    )


def _aggregate_step_positions(track: DataFrame) -> DataFrame:
    """Compute the mean position and bearing of ``reports`` per step and last stop, so each group is on one segment.

    The result is repartitioned by step before the join fans it out, which avoids downstream shuffles.
    """
    bearing_rad = radians(when(col("bearing") >= 0, col("bearing")))
    mean_bearing = pmod(
        degrees(atan2(F.sum(sin(bearing_rad)), F.sum(cos(bearing_rad)))), lit(360)
    )
    step_positions = track.groupBy(*_STEP_KEYS, "laststopid", "finalstopid").agg(
        F.min("lastupdate").alias("start_ms"),
        F.max("reported_routeid").alias("named"),
        count("*").alias("reports"),
        avg("lat").alias("lat"),
        avg("lng").alias("lng"),
        mean_bearing.alias("bearing"),
    )
    return materialize(step_positions).repartition(
        shuffle_partitions(track), *_STEP_KEYS
    )


def _viterbi_decode_routes(steps: pd.DataFrame) -> pd.DataFrame:
    """Run Viterbi decoding for one vehicle-day. Each path is a score and a linked list of routes, newest first."""
    steps = steps.sort_values("start_ms")
    paths = {None: (0.0, None)}
    gaps_ms = steps["start_ms"].diff().fillna(DAY_MS)
    for gap_ms, reported_route, routes, route_scores in zip(
        gaps_ms, steps["named"], steps["routes"], steps["evidence"]
    ):
        best_score, best_backpointer = max(paths.values(), key=itemgetter(0))
        switch_path = (
            best_score if gap_ms > _MEMORY_MS else best_score + _ROUTE_CHANGE_SCORE,
            best_backpointer,
        )
        stay_paths = {
            route: path for route, path in paths.items() if path[0] > switch_path[0]
        }
        emissions = (
            dict.fromkeys(stay_paths, 0.0)
            | dict(zip(routes.tolist(), route_scores.tolist()))
            | {None: _NO_ROUTE_SCORE}
        )
        paths = {}
        for route, emission in emissions.items():
            score, backpointer = stay_paths.get(route, switch_path)
            paths[route] = (
                score + emission + _ROUTE_MATCH_SCORE * (route == reported_route),
                (route, backpointer),
            )
    _, backpointer = max(paths.values(), key=itemgetter(0))
    reversed_routes = []
    while backpointer is not None:
        route, backpointer = backpointer
        reversed_routes.append(route)
    return steps[list(_STEP_KEYS)].assign(
        routeid=pd.array(reversed_routes[::-1], dtype="Int64")
    )


def _match_to_route_segments(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each report to the highest-scoring segment of its matched route."""
    fraction, distance_m = project_on_segment()
    report_columns = ("id", "lastupdate", "lat", "lng", "reported_routeid", "routeid")
    verdict = (
        when(expr("routeid IS NULL"), "unmatched")
        .when(expr("reported_routeid IS NULL"), "recovered")
        .when(expr("reported_routeid = routeid"), "confirmed")
        .otherwise("corrected")
    )
    location_columns = ("stop_seq", "progress_m", "offset_m")
    return (
        lookup_join(matched, segments, ["routeid"], "left")
        .withColumns(
            {
                "progress_m": col("start_m") + fraction * col("length_m"),
                "offset_m": distance_m,
            }
        )
        # Break ties in favour of the earlier segment, e.g. at the stop between two segments.
        .withColumn(
            "fit", _segment_match_score(col("offset_m")) - 1e-6 * col("stop_seq")
        )
        .groupBy(*report_columns, "minute", "part")
        .agg(*(max_by(column, "fit").alias(column) for column in location_columns))
        .select(
            *report_columns,
            verdict.alias("verdict"),
            *location_columns,
            (col("offset_m") > SEARCH_RADIUS_M).alias("off_route"),
        )
    )
