"""Tests for warehouse tables under duplicate, out-of-order and interrupted deliveries."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from fleetlens.analytics.warehouse import LineDaySummary, ReportHistory, VehicleState
from fleetlens.jobs.ingest import STORED_TABLES, apply_deliveries
from fleetlens.sources.deliveries import DeliveryTable, iter_pending_deliveries
from tests.awkward_city import MIDNIGHT
from tests.builders import (
    DAY,
    T0,
    make_df,
    make_timestamp,
    with_received_at,
    make_report,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def deliveries(spark):
    monday = [
        make_report("1", T0 - DAY),
        make_report("1", T0, delay=2.0),
        make_report("2", T0),
        make_report(None, T0),
    ]
    tuesday = [
        make_report("1", T0, delay=5.0),
        make_report("2", T0 - 1),
        make_report("2", T0 + DAY, delay=None),
        make_report("3", None),
    ]
    return {
        "monday": make_df(spark, with_received_at(monday, T0) * 2),
        "tuesday": make_df(spark, with_received_at(tuesday, T0 + DAY)),
    }


def content(table):
    return values(table.read(), *table.read().columns)


@pytest.mark.parametrize("kind", [VehicleState, ReportHistory, LineDaySummary])
def test_apply_is_idempotent_and_order_independent(spark, tmp_path, deliveries, kind):
    delivery_orders = {
        "once": ["monday", "tuesday"],
        "muddled": ["tuesday", "tuesday", "monday", "tuesday"],
    }
    for folder, names in delivery_orders.items():
        for name in names:
            kind(spark, f"{tmp_path}/{folder}").apply(name, deliveries[name])
    assert (
        content(kind(spark, f"{tmp_path}/once"))
        == content(kind(spark, f"{tmp_path}/muddled"))
        != []
    )


def test_failed_delivery_preserves_previous_state(spark, tmp_path, deliveries):
    state = VehicleState(spark, str(tmp_path))
    state.apply("monday", deliveries["monday"])
    rows_before = content(state)
    failing_lat = when(col("id") == "2", raise_error("made-up read error")).otherwise(
        col("lat")
    )
    with pytest.raises(Exception, match="read error"):
        state.apply("tuesday", deliveries["tuesday"].withColumn("lat", failing_lat))
    assert content(state) == rows_before
    state.apply("tuesday", deliveries["tuesday"])
    assert values(state.read(), "id", "lastupdate", "delay") == [
        ("1", T0, 5.0),
        ("2", T0 + DAY, None),
    ]


def test_history_rewrites_only_affected_partitions_and_quarantines_invalid_rows(
    spark, tmp_path, deliveries
):
    history = ReportHistory(spark, str(tmp_path))
    for name in ("monday", "tuesday", "monday"):
        history.apply(name, deliveries[name])
    corrected = history.read().filter(f"id = '1' AND lastupdate = {T0}")
    assert values(corrected, "delay", "messages") == [(5.0, 2)]
    rewritten_partitions = sorted(
        folder.name for folder in tmp_path.glob("history/*tuesday/event_date=*")
    )
    assert rewritten_partitions == ["event_date=2024-12-12", "event_date=2024-12-13"]
    (superseded_path,) = history.superseded_folders()
    assert superseded_path.endswith("monday/event_date=2024-12-12")
    assert values(history.read_quarantine(), "id", "lastupdate") == [
        (None, T0),
        (None, T0),
        ("3", None),
    ]


def test_retry_recovers_from_failure_between_summary_table_commits(
    spark, tmp_path, deliveries, monkeypatch
):
    summary = LineDaySummary(spark, str(tmp_path))
    original_commit = DeliveryTable.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveryTable, "commit", commit_and_fail)
        summary.apply("monday", deliveries["monday"])
    summary.apply("monday", deliveries["monday"])
    assert values(summary.read(), "reports", "vehicles") == [(2, 1), (6, 2)]


@pytest.mark.parametrize("days", [2, 8])
def test_history_is_partitioned_into_deliveries_by_received_date(spark, days):
    midnights = [MIDNIGHT + day * DAY for day in reversed(range(days))]
    boundary_times = [
        make_timestamp(midnight + ms, micros)
        for midnight in midnights
        for ms, micros in ((0, 0), (DAY, -1))
    ]
    daily_counts = []
    for name, delivery_df in iter_pending_deliveries(
        make_df(
            spark, [make_report("1", T0, received_at=time) for time in boundary_times]
        )
    ):
        assert all(
            f"received_date={name[:10]}" in path for path in delivery_df.inputFiles()
        )
        daily_counts.append((name[:10], delivery_df.count()))
    assert daily_counts == [(f"2025-03-{9 + day:02d}", 2) for day in range(days)]


@pytest.mark.parametrize("kind", STORED_TABLES)
def test_reingesting_a_day_applies_only_new_rows(spark, tmp_path, kind):
    def ingest(reports, folder):
        table = apply_deliveries(
            spark,
            kind,
            write_tables(tmp_path, position_reports=reports),
            f"{tmp_path}/{folder}",
        )
        return values(table, *table.columns)

    first, second, third = with_received_at(
        [make_report(vehicle_id, MIDNIGHT) for vehicle_id in "123"], MIDNIGHT
    )
    ingest([second], "twice")
    assert (
        ingest([second, third], "twice")
        == ingest([second, third], "once")
        == ingest([second, third], "twice")
    )
    with pytest.raises(ValueError, match="not those applied before"):
        ingest([first, second, third], "twice")


def test_incomplete_delivery_is_retried_before_new_rows_from_same_day(spark):
    first, second = with_received_at(
        [make_report(vehicle_id, MIDNIGHT) for vehicle_id in "12"], MIDNIGHT
    )
    ((incomplete_name, _),) = iter_pending_deliveries(make_df(spark, [first]))
    pending = iter_pending_deliveries(
        make_df(spark, [first, second]), {incomplete_name: False}
    )
    assert [
        (name == incomplete_name, values(delivery_df, "id"))
        for name, delivery_df in pending
    ] == [(True, ["1"]), (False, ["2"])]


def test_delivery_without_active_reports_leaves_summary_unchanged(
    spark, tmp_path, deliveries
):
    summary = LineDaySummary(spark, str(tmp_path))
    summary.apply("monday", deliveries["monday"])
    rows_before = content(summary)
    summary.apply("holiday", make_df(spark, [make_report("1", T0, isinactive="true")]))
    assert content(summary) == rows_before


@pytest.mark.parametrize("kind", [VehicleState, ReportHistory, LineDaySummary])
def test_rejects_path_traversal_in_delivery_name(spark, tmp_path, deliveries, kind):
    with pytest.raises(ValueError):
        kind(spark, str(tmp_path)).apply("../monday", deliveries["monday"])
    assert not list(tmp_path.iterdir())
