"""Tests for streaming across micro-batches: out-of-order and late reports, restarts and failure recovery."""

import random
import time
from bisect import insort
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from fleetlens import Until, run_all_tasks, run_task, task_results
from fleetlens.operators.filters import active_vehicles, delayed_vehicles
from fleetlens.plans import load_sql
from fleetlens.plans.settings import CITY_CENTRE
from fleetlens.sources import storage
from fleetlens.sources.tables import stream_table
from fleetlens.streaming import monitors, runtime, tasks
from fleetlens.streaming.event_time import LATENESS_MS
from fleetlens.streaming.runtime import (
    Checkpoint,
    Sink,
    read_output,
    run_resumable_stream,
)
from tests import awkward_city
from tests.builders import (
    DAY,
    MINUTE,
    SECOND,
    T0,
    make_arrow_table,
    make_df,
    make_timestamp,
    write_message_file,
    make_message,
    with_received_at,
    make_report,
    values,
)

CITY = awkward_city.tables(seed=2)


class ReportStream:
    """Test harness that appends to a reports table and restarts the stream from its checkpoint for each delivery."""

    def __init__(self, spark, folder, build):
        self.spark = spark
        self.folder = folder
        self.build = build
        self.table = folder / "position_reports.parquet"
        self.table.mkdir(parents=True)
        self.checkpoint = Checkpoint(spark, f"{folder}/checkpoint")
        self.deliveries = 0

    def deliver(self, reports, until=Until.CAUGHT_UP, **options):
        """Append the reports, run the stream, and return its cumulative output."""
        self.deliveries += 1
        rows = with_received_at(reports, first_ms=T0 + DAY * self.deliveries)
        pq.write_table(
            make_arrow_table("position_reports", rows),
            self.table / f"{self.deliveries}.parquet",
        )
        flow = self.build(
            stream_table(self.spark, str(self.folder), "position_reports"),
            self.checkpoint.ticks(),
        )
        sink = Sink(f"{self.folder}/output")
        run_resumable_stream(flow, sink, self.checkpoint, until, **options)
        return read_output(self.spark, flow, sink.path)


def make_out_of_order_batches():
    """Return the city's reports up to 20 s out of order, in three batches split at out-of-order arrivals."""
    rng = random.Random(0)
    arrivals = sorted(
        CITY["position_reports"],
        key=lambda row: (row["lastupdate"] or 0) + rng.choice([0, LATENESS_MS]),
    )
    arrivals = [
        row | {"received_at": make_timestamp(T0 + 9 * SECOND * index)}
        for index, row in enumerate(arrivals)
    ]
    event_times = [row["lastupdate"] or 0 for row in arrivals]
    late_indices = [
        index
        for index in range(1, len(event_times))
        if DAY < event_times[index] < event_times[index - 1]
    ]
    boundaries = [
        0,
        late_indices[len(late_indices) // 10],
        late_indices[len(late_indices) // 2],
        len(arrivals),
    ]
    return [arrivals[start:end] for start, end in pairwise(boundaries)]


def detect_area_crossings(reports, ticks):
    return monitors.area_crossings(
        reports,
        make_df(reports.sparkSession, CITY["watch_areas"], "watch_areas"),
        ticks,
    )


def compute_gap_extremes_per_batch(batches):
    """Yield the expected task 5 rows. The task emits immediately, so late reports never revise earlier batches."""
    histories = defaultdict(list)
    for batch in batches:
        for row in batch:
            if (
                None not in (row["id"], row["lastupdate"], row["isinactive"])
                and row["isinactive"].lower() != "true"
            ):
                insort(histories[row["id"]], row["lastupdate"])
        for vehicle_id, times in histories.items():
            while len(times) >= 10:
                gaps = [newer - older for older, newer in pairwise(times[:10])]
                yield vehicle_id, times[0], times[1], times[9], min(gaps), max(gaps)
                del times[0]


def test_late_report_updates_only_open_windows(spark, tmp_path):
    stream = ReportStream(spark, tmp_path, tasks.stream_delay_extremes)
    assert (
        stream.deliver(
            [make_report("1", T0 + 10 * SECOND * i, delay=i) for i in range(24)]
        ).count()
        == 20
    )
    windows = stream.deliver(
        [make_report("2", T0 + 100 * SECOND, delay=50), make_report("3", T0, delay=99)],
        Until.DRAINED,
    )
    assert windows.count() == 40
    assert values(windows.filter("max_delay >= 50"), "max_delay") == [50] * 7


@pytest.mark.parametrize(
    ("lateness_ms", "counted"), [(LATENESS_MS, 18), (10 * MINUTE, 36)]
)
def test_larger_allowed_lateness_includes_late_report(
    spark, tmp_path, lateness_ms, counted
):
    for event_time, until in ((T0 + 5 * MINUTE, Until.CAUGHT_UP), (T0, Until.DRAINED)):
        write_message_file(tmp_path / "in", [make_report("1", event_time)])
        run_task(
            spark,
            4,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "stream",
            until=until,
            lateness_ms=lateness_ms,
        )
    assert (
        sum(values(task_results(spark, 4, f"{tmp_path}/out"), "elements_len"))
        == counted
    )


@pytest.mark.parametrize(("max_ahead_ms", "counted"), [(None, 1), (MINUTE, 11)])
def test_max_ahead_prevents_data_loss_after_future_timestamp(
    spark, tmp_path, max_ahead_ms, counted
):
    now = time.time_ns() // 10**6
    on_time_reports = [make_report("2", now + i) for i in range(10)]
    for batch, until in (
        ([make_report("1", now + 365 * DAY)], Until.CAUGHT_UP),
        (on_time_reports, Until.DRAINED),
    ):
        write_message_file(tmp_path / "in", batch)
        run_task(
            spark,
            4,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "stream",
            until=until,
            max_ahead_ms=max_ahead_ms,
        )
    assert (
        sum(values(task_results(spark, 4, f"{tmp_path}/out"), "elements_len"))
        == 18 * counted
    )


def test_buffer_survives_restart_and_counts_duplicates(spark, tmp_path):
    stream = ReportStream(spark, tmp_path, tasks.stream_settled_improvements)
    reports = [make_report("1", T0 + MINUTE * i, delay=20 - i * i) for i in range(5)]
    assert stream.deliver(reports[:3]).isEmpty()
    assert values(
        stream.deliver([reports[3], reports[4], reports[4]], Until.DRAINED),
        "improvement",
    ) == [1, 3, 5]


def test_watermark_flushes_idle_vehicle_and_late_report_does_not_reopen_window(
    spark, tmp_path
):
    stream = ReportStream(spark, tmp_path, tasks.stream_ranked_improvements)
    assert stream.deliver(
        [make_report("1", T0, delay=5), make_report("1", T0 + SECOND, delay=3)]
    ).isEmpty()
    assert values(
        stream.deliver([make_report("2", T0 + 30 * SECOND)]), "id", "improvement"
    ) == [("1", 2)]
    late_report = make_report("1", T0 + 9 * SECOND, delay=0)
    next_day_report = make_report("1", T0 + DAY, delay=2.5)
    assert values(
        stream.deliver([late_report, next_day_report], Until.DRAINED), "improvement"
    ) == [0.5, 2]


def test_gap_extremes_include_report_one_day_late(spark, tmp_path):
    stream = ReportStream(
        spark, tmp_path, lambda reports, ticks: tasks.stream_gap_extremes(reports)
    )
    stream.deliver([make_report("1", T0 + SECOND * i) for i in range(10)])
    assert values(stream.deliver([make_report("1", T0 - DAY)]), "max_interval") == [
        SECOND,
        DAY + SECOND,
    ]


def test_state_survives_micro_batch_without_valid_reports(spark, tmp_path):
    stream = ReportStream(
        spark, tmp_path, lambda reports, ticks: tasks.stream_gap_extremes(reports)
    )
    assert stream.deliver([make_report(None, T0)]).isEmpty()
    stream.deliver([make_report("1", T0 + SECOND * i) for i in range(9)])
    stream.deliver([make_report(None, T0)])
    assert values(
        stream.deliver([make_report("1", T0 + MINUTE)]), "span_start", "max_interval"
    ) == [(T0, 52 * SECOND)]


def test_silence_alert_fires_only_after_tick_advances_watermark_past_one_minute(
    spark, tmp_path
):
    stream = ReportStream(spark, tmp_path, monitors.silent_vehicle_alerts)
    other_reports = [
        make_report("off duty", T0, isinactive="true"),
        make_report("2", T0 + MINUTE + LATENESS_MS),
    ]
    assert stream.deliver([make_report("1", T0), *other_reports]).isEmpty()
    stream.checkpoint.tick(T0 + MINUTE + LATENESS_MS + 1)
    assert values(stream.deliver([]), "id", "last_seen_ms") == [("1", T0)]


@pytest.mark.parametrize(("task", "rows"), [(4, 41), (5, 15)])
def test_failure_after_write_produces_no_duplicates_on_restart(
    spark, tmp_path, monkeypatch, task, rows
):
    reports = [make_report("1", T0 + 10 * SECOND * i) for i in range(24)]
    task_args = (spark, task, f"{tmp_path}/in", f"{tmp_path}/out", "stream")
    original_publish = storage.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("made-up loss of power")

    write_message_file(tmp_path / "in", reports[:12])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="loss of power"
    ):
        patch.setattr(storage, "publish", publish_and_fail)
        run_task(*task_args, until=Until.CAUGHT_UP)
    write_message_file(tmp_path / "in", reports[12:18])
    write_message_file(tmp_path / "in", reports[18:])
    run_task(*task_args, until=Until.DRAINED)
    assert task_results(spark, task, f"{tmp_path}/out").count() == rows


def test_live_stream_processes_new_files_until_stopped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "POLL_INTERVAL", "100 milliseconds")
    with run_task(spark, 5, f"{tmp_path}/in", f"{tmp_path}/out", "stream") as streams:
        for start in (0, 6, 12):
            write_message_file(
                tmp_path / "in",
                [make_report("1", T0 + i) for i in range(start, start + 6)],
            )
            streams.queries[0].processAllAvailable()
    assert not spark.streams.active
    assert task_results(spark, 5, f"{tmp_path}/out").count() == 9
    assert sorted(
        path.name for path in tmp_path.glob("out/_checkpoints/task5/carried/*")
    ) == ["1", "2"]


def test_all_five_tasks_stream_from_one_folder_and_stop_together(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "POLL_INTERVAL", "100 milliseconds")
    folders = (f"{tmp_path}/in", f"{tmp_path}/out")
    with run_all_tasks(
        spark, *folders, "stream", CITY_CENTRE, print_limit=0
    ) as streams:
        write_message_file(
            tmp_path / "in",
            [
                make_report("1", T0 + MINUTE * i, vtype=2, laststopid=i, delay=10.0 - i)
                for i in range(10)
            ],
        )
        for query in streams.queries:
            query.processAllAvailable()
    assert not spark.streams.active
    assert [task_results(spark, task, folders[1]).count() for task in range(1, 6)] == [
        10,
        1,
        8,
        52,
        1,
    ]
    with pytest.raises(FileExistsError):
        run_task(spark, 2, *folders, "stream")


def test_failed_drain_can_be_retried_but_not_resumed_as_live_stream(spark, tmp_path):
    # The second message is synthetic and deliberately truncated.
    write_message_file(tmp_path / "in", [make_report("1", T0), '{"attributes'])
    task_args = (spark, 4, f"{tmp_path}/in", f"{tmp_path}/out", "stream")
    with pytest.raises(Exception, match="malformed message"):
        run_task(*task_args, until=Until.DRAINED)
    with pytest.raises(RuntimeError, match="being drained"):
        run_task(*task_args, until=Until.CAUGHT_UP, on_error="drop")
    run_task(*task_args, until=Until.DRAINED, on_error="drop", max_files=1)
    assert task_results(spark, 4, f"{tmp_path}/out").count() == 18


def test_stream_rejects_drained_checkpoint_and_existing_batch_output(spark, tmp_path):
    write_message_file(tmp_path / "in", [make_report("1", T0)])
    run_task(
        spark,
        2,
        f"{tmp_path}/in",
        f"{tmp_path}/drained",
        "stream",
        until=Until.DRAINED,
        max_files=1,
    )
    with pytest.raises(RuntimeError, match="drained"):
        run_task(spark, 2, f"{tmp_path}/in", f"{tmp_path}/drained", "stream")
    run_task(spark, 2, f"{tmp_path}/in", f"{tmp_path}/batch")
    with pytest.raises(FileExistsError):
        run_all_tasks(
            spark, f"{tmp_path}/in", f"{tmp_path}/batch", "stream", CITY_CENTRE
        )
    assert not spark.streams.active
    assert [path.name for path in (tmp_path / "batch").iterdir()] == ["task2"]
