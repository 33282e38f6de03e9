"""End-to-end tests for the five tasks and their entry point, from message files to console output."""

import json

import pytest

from fleetlens import Box, Until, run_all_tasks, run_task
from fleetlens.jobs.tasks import task_results
from fleetlens.schema import REPORT_FIELDS
from tests.builders import (
    SECOND,
    T0,
    make_timestamp,
    write_message_file,
    make_report,
    values,
)

WORLD_BOX = Box(-180, 180, -180, 180)


@pytest.fixture(params=["batch", "stream"])
def printed(request, spark, tmp_path, capsys):
    def run_and_capture(task, reports, **options):
        write_message_file(tmp_path / "in", reports[1::2])
        write_message_file(tmp_path / "in" / "nested", reports[::2])
        dirs = (f"{tmp_path}/in", f"{tmp_path}/out")
        run_task(
            spark, task, *dirs, request.param, WORLD_BOX, until=Until.DRAINED, **options
        )
        return capsys.readouterr().out.splitlines()

    return run_and_capture


def make_decreasing_delay_reports():
    decreasing_reports = [
        make_report(f"300{k}", T0 + 5 * SECOND * i, delay=20 - k * i)
        for k in (1, 2, 3)
        for i in range(4)
    ]
    return decreasing_reports + [
        make_report("2000", T0 + 100, delay=0),
        make_report("2001", T0 + 100, delay=0),
    ]


def test_prints_active_vehicle_positions(printed):
    common_fields = {
        "lat": 49.192222,
        "lng": 16.605555,
        "lineid": 91,
        "routeid": 101,
        "delay": 2.0,
    }
    reports = [
        make_report(
            "1000",
            1_734_000_000_000 + 5 * SECOND * i,
            vtype=i,
            ltype=i,
            **common_fields,
        )
        for i in range(5)
    ]
    assert sorted(
        printed(1, reports + [make_report("1001", T0, isinactive="TRUE")])
    ) == [
        f"id:   1000 | vtype:  {i} | ltype:  {i} | lat: 49.1922 | lng: 16.6056 | bearing:  90.0 | lineid:   91 | "
        f"routeid:   101 | delay:  2.0 | lastupdate: 2024-12-12 10:40:{5 * i:02d} | "
        for i in range(5)
    ]


def test_prints_trolleybuses_at_final_stop(printed):
    stops = [(2, 999, 1000), (0, 2000, 2000), (1, 2001, 2001), (2, 2002, 2002)]
    reports = [
        make_report("1001", T0, vtype=vtype, laststopid=last, finalstopid=final)
        for vtype, last, final in stops
    ]
    assert printed(2, reports) == [
        "id:   1001 | laststopid:  2002 | finalstopid:  2002 | "
    ]


def test_prints_improvements_in_descending_order_per_window(printed):
    expected_order = [
        (3, 1),
        (2, 1),
        (1, 1),
        (3, 2),
        (3, 3),
        (2, 2),
        (2, 3),
        (1, 2),
        (1, 3),
    ]
    assert printed(3, make_decreasing_delay_reports()) == [
        f"ID: 300{k} | improvement: {k}.00 | previous Delay: {20 - k * (i - 1)}.00 | "
        f"current Delay: {20 - k * i}.00 | lastupdate: 2024-12-12 21:46:{40 + 5 * i}"
        for k, i in expected_order
    ]


def test_prints_all_lines_in_order_for_large_output(spark, printed, tmp_path):
    lines = printed(
        3,
        [
            make_report(f"Ž{k}", T0 + 3 * SECOND * i, delay=-k * i)
            for k in range(1, 31)
            for i in range(51)
        ],
    )
    written_rows = values(
        task_results(spark, 3, f"{tmp_path}/out"), "window_start", "rank", "line"
    )
    assert lines == [line for *_, line in written_rows] and len(lines) == 1500


def test_buffer_size_four_emits_only_first_improvement(printed):
    assert printed(3, make_decreasing_delay_reports(), buffer_size=4) == [
        f"ID: 300{k} | improvement: {k}.00 | previous Delay: 20.00 | current Delay: {20 - k}.00 | "
        "lastupdate: 2024-12-12 21:46:45"
        for k in (3, 2, 1)
    ]


def test_prints_min_and_max_delay_per_window(printed):
    expected = []
    for k in range(1, 41):
        window_end = T0 + 10 * SECOND * (k + 1)
        min_delay = max(1, k - 17)
        max_delay = min(k, 23)
        expected.append(
            f"window start: {make_timestamp(window_end - 180 * SECOND)} | window end: {make_timestamp(window_end)} | "
            f"elements: {max_delay - min_delay + 1:4} | min delay: {min_delay:2}.00 | max delay: {max_delay:2}.00 | "
        )
    assert (
        printed(
            4,
            [
                make_report(str(1000 + i), T0 + 10 * SECOND * i, delay=i)
                for i in range(24)
            ],
        )
        == expected
    )


def test_prints_min_and_max_report_interval_per_vehicle(printed):
    reports = [
        make_report(f"500{k}", T0 + 10 * SECOND * i)
        for k in (1, 2, 3)
        for i in range(10)
    ]
    assert sorted(printed(5, reports)) == [
        f"ID:   500{k} | From: 2024-12-12 21:46:50 | To: 2024-12-12 21:48:10 | "
        "Min Interval: 10.00s | Max Interval: 10.00s"
        for k in (1, 2, 3)
    ]


def test_malformed_message_fails_task_without_writing_results(printed, tmp_path):
    # The second message is synthetic and intentionally truncated.
    with pytest.raises(Exception, match="malformed message in 000000.json"):
        printed(2, [make_report("1", T0), '{"attributes": {"id'])
    assert not list(tmp_path.glob("out/task2/**/part-*"))


def test_text_output_contains_all_report_fields(spark, tmp_path):
    report = make_report("1", T0, linename='N8 → "depot"\t', bearing=None)
    write_message_file(tmp_path / "in", [report])
    run_task(spark, 1, f"{tmp_path}/in", f"{tmp_path}/out", box=WORLD_BOX)
    (line,) = [
        line
        for part in tmp_path.glob("out/task1/part-*.txt")
        for line in part.read_text().splitlines()
    ]
    assert list(json.loads(line).items()) == [
        (field, report[field]) for field in REPORT_FIELDS
    ]


def test_run_all_tasks_writes_one_directory_per_task_and_never_overwrites(
    spark, tmp_path
):
    write_message_file(
        tmp_path / "in",
        [
            make_report("1", T0 + i, vtype=2, laststopid=i, delay=10.0 - i)
            for i in range(10)
        ],
    )
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/out", "batch", WORLD_BOX)
    run_all_tasks(*args, fmt="parquet")
    with pytest.raises(FileExistsError):
        run_all_tasks(*args)
    counts = [
        task_results(spark, task, f"{tmp_path}/out", "parquet").count()
        for task in range(1, 6)
    ]
    assert counts == [10, 1, 9, 18, 1]


@pytest.mark.parametrize(("limit", "lines"), [(0, 0), (3, 4), (18, 18), (None, 18)])
def test_print_limit_does_not_truncate_output_files(
    spark, tmp_path, capsys, limit, lines
):
    write_message_file(tmp_path / "in", [make_report("1", T0)])
    run_task(spark, 4, f"{tmp_path}/in", f"{tmp_path}/out", print_limit=limit)
    assert len(capsys.readouterr().out.splitlines()) == lines
    assert task_results(spark, 4, f"{tmp_path}/out").count() == 18


@pytest.mark.parametrize(
    "wrong",
    [
        {"task": 6},
        {"mode": "live"},
        {"box": None},
        {"on_error": "ignore"},
        {"fmt": "csv"},
        {"until": "noon"},
    ],
)
def test_rejects_invalid_arguments_before_writing(spark, tmp_path, wrong):
    dirs = {"data_dir": f"{tmp_path}/in", "output_dir": f"{tmp_path}/out"}
    base_kwargs = {"task": 0, "mode": "stream", "box": WORLD_BOX} | dirs
    with pytest.raises(ValueError):
        run_task(spark, **base_kwargs | wrong)
    assert not list(tmp_path.iterdir())
