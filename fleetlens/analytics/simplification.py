"""Simplify daily tracks for storage and playback, with bounded error at every report timestamp.

The minimal set of points is the shortest path over all valid segments, which can take quadratic time to find.
A fast greedy path is tried first and accepted if a lower bound proves it is a 2-approximation.
"""

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetlens.functions.clock import DAY_MS, floor_to
from fleetlens.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE, valid_position
from fleetlens.operators.filters import active_vehicles
from fleetlens.operators.tracks import get_latest_versions
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

_DIRECTIONS = np.radians([0, 45, 90, 135])


def simplify_tracks(reports: DataFrame, tolerance_m: float = 100) -> DataFrame:
    """Return the simplified track for each vehicle and date as ``id``, ``lastupdate``, ``lat``, ``lng``.

    Linear interpolation between retained points is within ``tolerance_m`` of every dropped point at its
    timestamp. Endpoints are always retained, and the result has at most twice the minimum number of points.
    Reports are deduplicated first, so a task holds at most one point per millisecond of a day.
    """

    def simplify_track(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("lastupdate")[["id", "lastupdate", "lat", "lng"]]
        times = track["lastupdate"].to_numpy()
        points = track[["lat", "lng"]].to_numpy()
        return track.iloc[select_simplified_indices(times, points, tolerance_m)]

    valid_reports = active_vehicles(reports, "id", "lastupdate").where(valid_position())
    return (
        get_latest_versions(valid_reports, "lat", "lng")
        .select(
            "id",
            "lastupdate",
            "lat",
            "lng",
            floor_to("lastupdate", DAY_MS).alias("day"),
        )
        .groupBy("id", "day")
        .applyInPandas(
            simplify_track, "id string, lastupdate bigint, lat double, lng double"
        )
    )


def select_simplified_indices(
    times: np.ndarray, points: np.ndarray, tolerance_m: float
) -> list[int]:
    """Return indices into ``points`` (lat, lng rows) that meet the tolerance, using at most twice the minimum."""
    track = _ProjectedTrack(times, points, tolerance_m)
    greedy_indices = track.greedy_path()
    return (
        greedy_indices
        if track.needs_at_least(len(greedy_indices) / 2)
        else track.shortest_path()
    )


class _ProjectedTrack:
    """A track and its projections onto four compass directions, in units of the tolerance.

    A projected error never exceeds the true error, so a segment that fails in any projection is invalid.
    """

    def __init__(
        self, times: np.ndarray, points: np.ndarray, tolerance_m: float
    ) -> None:
        self._times = times - times[0]
        self._points = points
        self._limit_m = tolerance_m * (1 - 1e-9)
        self._last = len(times) - 1
        tolerance_deg = tolerance_m / METRES_PER_DEGREE
        east_scale = np.cos(
            np.radians(min(np.abs(points[:, 0]).max() + tolerance_deg, 90))
        )
        # Near a pole or across the antimeridian, nearby points can differ widely in longitude.
        if tolerance_deg > 5 * east_scale or np.ptp(points[:, 1]) > 350:
            east_scale = 0
        axes = np.array([np.cos(_DIRECTIONS), east_scale * np.sin(_DIRECTIONS)])
        self._shadows = (points - points[0]) @ axes / (1.001 * tolerance_deg + 1e-12)

    def greedy_path(self) -> list[int]:
        """Greedily take the longest valid segment in a lookahead window, widening it while segments are long."""
        path = [0]
        while (start := path[-1]) < self._last:
            lookahead = 64
            while True:
                targets, has_more = self._plausible_targets(start, lookahead)
                end = next(self._valid_targets(start, targets))
                if not has_more or end - start < lookahead // 8:
                    break
                lookahead *= 4
            path.append(end)
        return path

    def shortest_path(self) -> list[int]:
        """Find the path with the fewest points by breadth-first search over all valid segments."""
        predecessors = np.full(self._last + 1, -1)
        queue = deque([0])
        while predecessors[self._last] < 0:
            start = queue.popleft()
            lookahead = 16
            has_more = True
            while has_more:
                lookahead *= 4
                targets, has_more = self._plausible_targets(start, lookahead)
            for end in self._valid_targets(start, targets[predecessors[targets] < 0]):
                predecessors[end] = start
                queue.append(end)
                if end == self._last:
                    break
        path = [self._last]
        while path[-1]:
            path.append(int(predecessors[path[-1]]))
        return path[::-1]

    def needs_at_least(self, point_count: float) -> bool:
        """Return whether at least ``point_count`` points are provably needed: one inside each span with no linear fit."""
        lower_bound, times, checkers = (
            2,
            self._times.tolist(),
            [_LinearFitChecker() for _ in _DIRECTIONS],
        )
        for i, time in enumerate(times):
            if lower_bound >= point_count:
                break
            if not all(
                checker.admits(time, value)
                for checker, value in zip(checkers, self._shadows[i].tolist())
            ):
                lower_bound, checkers = lower_bound + 1, [
                    _LinearFitChecker() for _ in _DIRECTIONS
                ]
                for checker, values in zip(
                    checkers, self._shadows[i - 1 : i + 1].T.tolist()
                ):
                    checker.admits(times[i - 1], values[0])
                    checker.admits(time, values[1])
        return lower_bound >= point_count

    def _plausible_targets(self, start: int, lookahead: int) -> tuple[np.ndarray, bool]:
        """Return endpoints within the velocity bounds of skipped points, and whether more may lie past ``lookahead``."""
        window = slice(start + 1, start + lookahead)
        elapsed = (self._times[window] - self._times[start])[:, None]
        velocity = (self._shadows[window] - self._shadows[start]) / elapsed
        margin = 1 / elapsed
        min_velocity = np.maximum.accumulate(velocity - margin)
        max_velocity = np.minimum.accumulate(velocity + margin)
        targets = (
            start
            + 1
            + np.flatnonzero(
                ((min_velocity <= velocity) & (velocity <= max_velocity)).all(axis=1)
            )
        )
        return (
            targets,
            start + lookahead <= self._last
            and (min_velocity[-1] <= max_velocity[-1]).all(),
        )

    def _valid_targets(self, start: int, targets: np.ndarray) -> Iterator[int]:
        """Yield targets that pass the exact error check, farthest first. A failure's worst point prunes the rest."""
        while len(targets):
            skipped = np.arange(start + 1, targets[-1])
            end = targets[-1:]
            targets = targets[:-1]
            errors = self._errors_m(start, skipped, end)
            if errors.max(initial=0) <= self._limit_m:
                yield int(end[0])
            else:
                worst_index = skipped[errors.argmax(keepdims=True)]
                targets = targets[
                    (targets <= worst_index)
                    | (self._errors_m(start, worst_index, targets) <= self._limit_m)
                ]

    def _errors_m(self, start: int, skipped: np.ndarray, end: np.ndarray) -> np.ndarray:
        fraction = (self._times[skipped] - self._times[start]) / (
            self._times[end] - self._times[start]
        )
        interpolated = self._points[start] + fraction[:, None] * (
            self._points[end] - self._points[start]
        )
        return _great_circle_m(self._points[skipped], interpolated)


class _LinearFitChecker:
    """Incrementally checks whether a straight line fits all points with an error of at most 1 (O'Rourke, 1981)."""

    def __init__(self) -> None:
        self._from_below = _MaxSlopeTracker()
        self._from_above = _MaxSlopeTracker()

    def admits(self, time: float, value: float) -> bool:
        return self._from_below.add(time, value) >= -self._from_above.add(time, -value)


class _MaxSlopeTracker:
    """Tracks the maximum slope of a line above each point's ``value - 1`` and below each later ``value + 1``."""

    def __init__(self) -> None:
        self._slope, self._hull = math.inf, deque()

    def add(self, time: float, value: float) -> float:
        hull = self._hull
        lower_point = (time, value - 1)
        upper_point = (time, value + 1)
        if hull and _slope(hull[0], upper_point) < self._slope:
            while len(hull) > 1 and _slope(hull[1], upper_point) <= _slope(
                hull[0], upper_point
            ):
                hull.popleft()
            self._slope = _slope(hull[0], upper_point)
        while len(hull) > 1 and _slope(hull[-2], hull[-1]) <= _slope(
            hull[-2], lower_point
        ):
            hull.pop()
        hull.append(lower_point)
        return self._slope


def _slope(earlier: tuple[float, float], later: tuple[float, float]) -> float:
    return (later[1] - earlier[1]) / (later[0] - earlier[0])


def _great_circle_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = np.radians(a), np.radians(b)
    sin_sq_half_deltas = np.sin((b - a) / 2) ** 2
    haversine = (
        sin_sq_half_deltas[:, 0]
        + np.cos(a[:, 0]) * np.cos(b[:, 0]) * sin_sq_half_deltas[:, 1]
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
