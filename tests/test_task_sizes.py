"""Tests that the data held per Spark task or micro-batch stays bounded regardless of daily report volume."""

import pytest
from pyspark.sql.functions import col

from fleetlens.analytics import warehouse
from fleetlens.models.examples import recovery_examples
from fleetlens.operators import slices
from fleetlens.plans import load_sql
from fleetlens.sources.deliveries import iter_pending_deliveries
from fleetlens.sources.feed import message_time
from fleetlens.sources.tables import read_reports
from fleetlens.streaming.backlog import replay_in_chunks
from tests.builders import (
    DAY,
    SECOND,
    T0,
    make_df,
    make_message,
    with_received_at,
    make_report,
    values,
    write_tables,
)
from tests.comparison import assert_same_table
from tests.event_log import logged_events, peak_writer_memory, task_metrics

WAVE_ROWS = 1_000


@pytest.fixture
def small_waves(spark, monkeypatch):
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    monkeypatch.setattr(slices, "TASK_ROWS", WAVE_ROWS // num_tasks)


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory):
    """Write nearly 3 * WAVE_ROWS synthetic reports for one date, with duplicates, corrections and a null timestamp."""
    base_reports = [
        make_report(
            str(vehicle_id),
            T0 + 60 * SECOND * i + 250 * vehicle_id,
            delay=(vehicle_id + i) % 13,
            lat=41.0 + i % 3,
        )
        for vehicle_id in range(200)
        for i in range(12)
    ]
    reports = [
        *base_reports,
        *base_reports[::11],
        *(row | {"lat": 40.0, "delay": 0.5} for row in base_reports[::17]),
        make_report("1", None),
    ]
    area = {
        "area_id": 1,
        "lat_min": 41.5,
        "lat_max": 43.5,
        "lng_min": -37.0,
        "lng_max": -36.0,
    }
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        position_reports=with_received_at(reports),
        watch_areas=[area],
    )


def test_backlog_is_split_without_sorting(spark, tmp_path, busy_day):
    with logged_events(spark, tmp_path / "log") as events:
        list(
            replay_in_chunks(
                read_reports(spark, busy_day),
                col("lastupdate"),
                f"{tmp_path}/landed",
                "parquet",
            )
        )
    assert peak_writer_memory(events) == 0


def test_replay_writes_all_messages_in_bounded_time_ordered_chunks(
    spark, tmp_path, small_waves
):
    lines = [make_message(make_report("1", T0 + i)) for i in range(2_500)]
    messages = make_df(
        spark, [{"message": line} for line in reversed(lines)], "feed_messages"
    ).select("message")
    written_lines = []
    for _ in replay_in_chunks(messages, message_time(), str(tmp_path), "text"):
        previous_count = len(written_lines)
        written_lines = [
            line
            for file in tmp_path.glob("*/part-*")
            for line in file.read_text().splitlines()
        ]
        assert len(written_lines) - previous_count <= WAVE_ROWS
        assert sorted(written_lines) == sorted(lines[: len(written_lines)])
    assert len(written_lines) == len(lines)


def test_deliveries_are_split_without_sorting(spark, tmp_path, busy_day):
    reports = read_reports(spark, busy_day)
    with logged_events(spark, tmp_path / "log") as events:
        assert (
            sum(
                delivery_df.count()
                for _, delivery_df in iter_pending_deliveries(reports)
            )
            == reports.count()
        )
    assert peak_writer_memory(events) == 0


def test_upsert_ranks_only_reports_with_latest_timestamp_per_vehicle(
    spark, tmp_path, monkeypatch
):
    ranked_counts = []
    original_rank = warehouse.newest_reports

    def count_and_rank(reports, count):
        ranked_counts.append(reports.count())
        return original_rank(reports, count)

    monkeypatch.setattr(warehouse, "newest_reports", count_and_rank)
    base_reports = [
        make_report(vehicle_id, T0 - i) for vehicle_id in "12" for i in range(100)
    ]
    state = warehouse.VehicleState(spark, str(tmp_path))
    state.apply(
        "monday", make_df(spark, [*base_reports, make_report("1", T0, delay=None)])
    )
    assert values(state.read(), "id", "lastupdate", "delay") == [
        ("1", T0, None),
        ("2", T0, 1.0),
    ]
    assert ranked_counts == [3]


def test_labelling_task_count_scales_with_input_size(
    spark, tmp_path, busy_day, monkeypatch
):
    reports = read_reports(spark, busy_day)
    expected = recovery_examples(reports).toArrow()
    monkeypatch.setattr(slices, "TASK_ROWS", 100)
    with logged_events(spark, tmp_path / "log") as events:
        assert_same_table(recovery_examples(reports).toArrow(), expected)
    shuffle_read_counts = [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in task_metrics(events)
    ]
    assert expected.num_rows > 0
    assert max(shuffle_read_counts) < sum(
        shuffle_read_counts
    ) / slices.shuffle_partitions(reports)


def test_correction_does_not_shuffle_unchanged_rows_in_same_hour(spark, tmp_path):
    history = warehouse.ReportHistory(spark, str(tmp_path))
    history.apply(
        "monday",
        make_df(
            spark,
            with_received_at([make_report("1", T0 + i) for i in range(1_000)], T0),
        ),
    )
    with logged_events(spark, tmp_path / "log") as events:
        history.apply("tuesday", make_df(spark, [make_report("1", T0, delay=5.0)]))
    assert values(
        history.read().groupBy("delay", "messages").count(), "delay", "count"
    ) == [(1.0, 999), (5.0, 1)]
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics(events)
        )
        < 20
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_late_and_undated_reports_merge_with_or_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(warehouse, "BROADCAST_ROWS", broadcast_rows)
    history = warehouse.ReportHistory(spark, str(tmp_path))
    t0_ns = T0 * 10**6
    history.apply(
        "monday",
        make_df(
            spark,
            with_received_at(
                [make_report("1", ts) for ts in (T0, T0 + 1, t0_ns, t0_ns + 1)], T0
            ),
        ),
    )
    history.apply(
        "tuesday",
        make_df(
            spark, [make_report("1", ts, delay=5.0) for ts in (T0, T0 + DAY, t0_ns)]
        ),
    )
    expected = [
        (T0, 5.0, 2),
        (T0 + 1, 1.0, 1),
        (T0 + DAY, 5.0, 1),
        (t0_ns, 5.0, 2),
        (t0_ns + 1, 1.0, 1),
    ]
    assert values(history.read(), "lastupdate", "delay", "messages") == expected
