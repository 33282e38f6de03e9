"""Tests that simplified tracks meet the error bound with a point count close to the brute-force minimum."""

from itertools import pairwise

import numpy as np
import pytest

from fleetlens.analytics import simplification
from fleetlens.analytics.simplification import simplify_tracks
from fleetlens.plans import load_sql
from fleetlens.sources.tables import read_reports
from tests.builders import DAY, MINUTE, make_df, make_report, values
from tests.comparison import connect_duckdb


def unit_vectors(lat, lng):
    lat, lng = np.radians(lat), np.radians(lng)
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


def is_valid_shortcut(track, start, end):
    time, lat, lng = track[start : end + 1].T
    interpolated = [
        np.interp(time, time[[0, -1]], axis[[0, -1]]) for axis in (lat, lng)
    ]
    max_chord = np.linalg.norm(
        unit_vectors(lat, lng) - unit_vectors(*interpolated), axis=1
    ).max()
    return max_chord <= 2 * np.sin(100 / 6_371_000 / 2)


def min_points_required(track):
    min_points = [1]
    for end in range(1, len(track)):
        starts = sorted(range(end), key=lambda start: (min_points[start], -start))
        min_points.append(
            1
            + next(
                min_points[start]
                for start in starts
                if is_valid_shortcut(track, start, end)
            )
        )
    return min_points[-1]


def verify_error_bounds(tables_dir, simplified):
    """Assert that each simplified track meets the error bound, then yield (original track, retained point count)."""
    positions_sql = f"""SELECT id, lastupdate, lat, lng FROM ({load_sql("located_active_reports")})
                    WHERE id IS NOT NULL AND lastupdate IS NOT NULL
                    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1"""
    merged = (
        connect_duckdb(tables_dir)
        .sql(positions_sql)
        .df()
        .merge(simplified, how="left", indicator=True, validate="1:1")
    )
    assert (merged["_merge"] == "both").sum() == len(simplified)
    for _, vehicle_day in merged.sort_values("lastupdate").groupby(
        ["id", merged["lastupdate"] // DAY]
    ):
        track, retained_indices = vehicle_day[
            ["lastupdate", "lat", "lng"]
        ].to_numpy(), np.flatnonzero(vehicle_day["_merge"] == "both")
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        assert all(
            is_valid_shortcut(track, start, end)
            for start, end in pairwise(retained_indices)
        )
        yield track, len(retained_indices)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_meets_error_bound_with_near_minimal_point_count(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    tracks = list(
        verify_error_bounds(
            tables_dir, simplify_tracks(read_reports(spark, tables_dir)).toPandas()
        )
    )
    assert sum(retained_count for _, retained_count in tracks) <= 1.25 * sum(
        min_points_required(track) for track, _ in tracks
    )


def simplify_and_verify(north_m, east_m):
    """Simplify a track built from offsets 10 s apart, check the error bound and return (track, retained indices)."""
    times = 10_000 * np.arange(len(north_m))
    track = np.column_stack([times, 41.7 + north_m / 111_195, -36.2 + east_m / 83_020])
    retained_indices = simplification.select_simplified_indices(
        times, track[:, 1:], 100
    )
    assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
    assert all(
        is_valid_shortcut(track, start, end)
        for start, end in pairwise(retained_indices)
    )
    return track, retained_indices


def test_zigzag_within_tolerance_keeps_only_endpoints():
    north_m = np.array([0, *[80, -80] * 499, 0])
    assert simplify_and_verify(north_m, 0 * north_m)[1] == [0, 999]


@pytest.mark.parametrize("seed", range(40))
def test_jittered_tracks_keep_at_most_twice_the_minimum_points(seed):
    rng = np.random.default_rng(seed)
    drift = rng.normal(0, rng.choice([0, 10, 60]), (2, 70)).cumsum(axis=1)
    jitter = rng.choice([-1, 0, 1], (2, 70), p=[0.47, 0.06, 0.47]) * rng.uniform(
        20, 95, (2, 1)
    )
    track, retained_indices = simplify_and_verify(*(drift + jitter))
    min_points = min_points_required(track)
    projected_track = simplification._ProjectedTrack(track[:, 0], track[:, 1:], 100)
    assert len(retained_indices) <= 2 * min_points
    assert len(
        projected_track.shortest_path()
    ) == min_points and not projected_track.needs_at_least(min_points + 1)


def test_high_frequency_stationary_track_keeps_two_points(spark):
    reports = spark.range(0, DAY, 200).selectExpr(
        "'1' AS id",
        "id AS lastupdate",
        "41.7d AS lat",
        "-36.2d AS lng",
        "'false' AS isinactive",
    )
    assert (
        simplify_tracks(
            reports.selectExpr("*", "timestamp_ntz'2025-03-09' AS received_at")
        ).count()
        == 2
    )


def test_distance_computations_stay_linear_for_oscillating_track(monkeypatch):
    batch_sizes = []
    original_distance = simplification._great_circle_m

    def distance_spy(a, b):
        batch_sizes.append(len(b))
        return original_distance(a, b)

    monkeypatch.setattr(simplification, "_great_circle_m", distance_spy)
    times = np.arange(3000)
    track = np.column_stack(
        [times, 41.7 + 0.00077 * (times % 2), -36.2 + 0.00102 * (times % 2)]
    )
    retained_indices = simplification.select_simplified_indices(
        times, track[:, 1:], 100
    )
    assert all(
        is_valid_shortcut(track, start, end)
        for start, end in pairwise(retained_indices)
    )
    assert sum(batch_sizes) < 100 * len(track)


def test_stationary_vehicle_keeps_two_points_per_day(spark):
    reports = make_df(
        spark, [make_report("1", time) for time in range(0, 2 * DAY, MINUTE)]
    )
    assert values(simplify_tracks(reports), "lastupdate") == [
        0,
        DAY - MINUTE,
        DAY,
        2 * DAY - MINUTE,
    ]
