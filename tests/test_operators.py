"""Unit tests for the core task operators, with hand-computed expected results."""

import pytest

from fleetlens.functions import rendering
from fleetlens.operators import cadence, delays, filters, tracks
from tests.builders import DAY, HOUR, SECOND, T0, make_df, make_report, values


def make_series_df(spark, column, column_values, step=10 * SECOND):
    rows = [
        make_report("1", T0 + step * i, **{column: value})
        for i, value in enumerate(column_values)
    ]
    return make_df(spark, reversed(rows))


def test_active_filter_excludes_only_case_insensitive_true_and_null(spark):
    reports = make_series_df(
        spark, "isinactive", ["true", "TRUE", None, "false", "1", " true", ""]
    )
    assert values(filters.active_vehicles(reports), "isinactive") == [
        "",
        " true",
        "1",
        "false",
    ]


def test_bounding_box_is_inclusive_and_empty_when_inverted(spark):
    reports = make_series_df(spark, "lat", [49.1, 49.2, 49.200001, 49.099999, None])
    assert values(
        filters.vehicles_in_box(reports, 49.1, 49.2, -36.2, -36.2), "lat"
    ) == [49.1, 49.2]
    assert filters.vehicles_in_box(reports, 49.2, 49.1, -37, -36).isEmpty()


def test_final_stop_filter_keeps_duplicates_and_drops_null_stops(spark):
    final_stop_reports = [make_report("1", T0, vtype=2, laststopid=9)] * 3
    null_stop_report = make_report("2", T0, vtype=2, laststopid=None, finalstopid=None)
    assert (
        values(
            filters.filter_at_final_stop(
                make_df(spark, [*final_stop_reports, null_stop_report])
            ),
            "id",
        )
        == ["1"] * 3
    )


def test_delayed_filter_requires_positive_delay(spark):
    assert values(
        filters.delayed_vehicles(make_series_df(spark, "delay", [-1, 0, 0.5, None])),
        "delay",
    ) == [0.5]


@pytest.mark.parametrize("step", [SECOND, HOUR, 400 * DAY])
def test_improvements_compare_reports_regardless_of_time_gap(spark, step):
    changes = delays.delay_changes(
        make_series_df(spark, "delay", [5, 5, 7, None, 0, -2], step)
    )
    improvements = values(
        delays.delay_improvements(changes), "lastupdate", "improvement"
    )
    assert improvements == [(T0 + 4 * step, 7), (T0 + 5 * step, 2)]


def test_latest_improvement_uses_only_last_change(spark):
    assert delays.latest_delay_improvement(
        make_series_df(spark, "delay", [9, 4, 6])
    ).isEmpty()
    assert values(
        delays.latest_delay_improvement(make_series_df(spark, "delay", [9, 4, 3])),
        "rank",
        "improvement",
    ) == [(1, 1)]


@pytest.mark.parametrize(
    ("buffer_size", "settled"), [(2, [2, 3, 4, 5]), (4, [2, 3]), (6, [])]
)
def test_settled_changes_exclude_buffered_changes(spark, buffer_size, settled):
    assert (
        values(
            delays.settled_delay_changes(
                make_series_df(spark, "delay", range(5), HOUR), buffer_size
            ),
            "seq",
        )
        == settled
    )


def test_window_end_is_exclusive(spark):
    windows = delays.delay_extremes(make_df(spark, [make_report(None, T0)]))
    assert values(windows, "window_end") == [T0 + 10 * SECOND * k for k in range(1, 19)]


def test_window_size_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError):
        delays.delay_extremes(make_df(spark, []), size_ms=25, slide_ms=10)


def test_gap_extremes_start_at_tenth_report(spark):
    reports = [
        make_report(str(count), T0 + HOUR // 4 * i)
        for count in (9, 10, 12)
        for i in range(count)
    ]
    assert values(cadence.report_gap_extremes(make_df(spark, reports)), "id") == [
        "10",
        "12",
        "12",
        "12",
    ]


def test_gap_window_evicts_oldest_gap_and_includes_duplicate_timestamp(spark):
    seconds = [0, *range(60, 150, 10), 140]
    extremes = cadence.report_gap_extremes(
        make_df(spark, [make_report("1", SECOND * s) for s in seconds])
    )
    assert values(
        extremes, "span_start", "datetime_from", "min_interval", "max_interval"
    ) == [
        (0, 60_000, 10_000, 60_000),
        (60_000, 70_000, 0, 10_000),
    ]


def test_deduplication_keeps_latest_version_including_nulls(spark):
    versions = make_df(
        spark,
        [make_report("1", T0, delay=9.0), make_report("1", T0, delay=None, lat=1.0)],
    )
    assert values(
        tracks.get_latest_versions(versions, "delay", "lat"), "delay", "lat"
    ) == [(None, 1.0)]
    assert values(
        tracks.build_active_track(versions, ["lat"], ["delay"]), "delay", "lat"
    ) == [(None, 1.0)]


def test_rendering_rounds_half_away_from_zero_without_truncating(spark):
    reports = make_df(
        spark,
        [
            make_report("hire-12345", -1, delay=-2.25, lat=41.70005),
            make_report("2", T0, bearing=None),
        ],
    )
    null_line, line = values(rendering.render_positions(reports), "line")
    assert null_line is None
    for part in (
        "id: hire-12345 |",
        "lat: 41.7001 |",
        "delay: -2.3 |",
        "lastupdate: 1969-12-31 23:59:59 |",
    ):
        assert part in line
