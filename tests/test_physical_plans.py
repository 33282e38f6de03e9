"""Physical plan checks: no Cartesian joins or Python UDFs, pruned scans and shared shuffles."""

import re

import pytest

from fleetlens.models import examples
from fleetlens.operators.arrivals import stop_arrivals
from fleetlens.plans import geography, history, quality, service
from fleetlens.sources.feed import parse_feed
from fleetlens.sources.tables import read_reports, read_table


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "plan",
    [
        geography.area_occupancy,
        geography.area_visits,
        geography.nearest_stop_match,
        geography.off_route_reports,
    ]
    + [service.transfer_waits, service.skipped_stops, quality.feed_interruptions],
)
def test_range_and_spatial_joins_are_equi_joins_in_the_jvm(spark, small_tables, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", executed_plan(plan(spark, small_tables))
    )


@pytest.mark.parametrize(
    "plan",
    [
        history.delay_changes,
        history.report_gap_extremes,
        quality.vehicle_cadence,
        quality.position_spikes,
    ]
    + [geography.vehicle_daily_distance, service.vehicle_trips, service.delay_episodes],
)
def test_sliced_windows_scan_the_history_once(spark, small_tables, plan):
    assert executed_plan(plan(spark, small_tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    "along_track",
    [stop_arrivals, examples.recovery_examples, examples.final_stop_examples],
)
def test_track_is_deduplicated_and_sorted_in_one_shuffle(
    spark, small_tables, along_track
):
    assert (
        executed_plan(along_track(read_reports(spark, small_tables))).count("Exchange")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = executed_plan(history.delay_extremes(spark, small_tables))
    assert "GreaterThan(delay,0.0)" in plan
    assert "Not(In(isinactive" in plan
    assert (
        "ReadSchema: struct<delay:double,isinactive:string,lastupdate:bigint>" in plan
    )


def test_latest_reports_are_limited_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        executed_plan(history.vehicle_timeline(spark, small_tables)),
    )


@pytest.mark.parametrize("on_error", ["drop", "fail"])
def test_json_is_parsed_once_regardless_of_downstream_filters(
    spark, empty_tables, on_error
):
    reports = parse_feed(read_table(spark, empty_tables, "feed_messages"), on_error)
    assert (
        executed_plan(reports.where("lat > 0 AND lng < 0 AND delay > 1")).count(
            "from_json"
        )
        == 1
    )
