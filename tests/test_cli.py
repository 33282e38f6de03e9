"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from fleetlens import cli
from fleetlens.analytics.warehouse import VehicleState
from tests.builders import (
    MINUTE,
    T0,
    write_message_file,
    make_message,
    with_received_at,
    make_report,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line):
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_command


def test_archive_replay_and_run(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "20241212214641000000.json").write_text(
        make_message(make_report("77", T0))
    )
    archive_arg = f"--archive-dir {tmp_path}/archive"
    run(
        f"archive --data-dir {tmp_path}/in {archive_arg} --checkpoint-dir {tmp_path}/progress --until caught-up"
    )
    run(f"replay {archive_arg} --date 2024-12-12 --data-dir {tmp_path}/replayed")
    dir_args = f"--data_dir {tmp_path}/replayed --output_dir {tmp_path}/out"
    assert run(
        f"run --task 1 --mode batch --bounding-box -90 90 -180 180 {dir_args} --print-limit all"
    ).startswith("id:     77 | vtype:  3")


def test_validate_parse_and_ingest(run, spark, tmp_path):
    # The last message is synthetic and intentionally truncated.
    write_message_file(
        tmp_path / "in",
        [
            make_report("1", T0),
            make_report("2", T0, isinactive="true"),
            '{"attributes": {',
        ],
    )
    for command in ("validate", "parse", "ingest --on-error drop --until caught-up"):
        run(
            f"{command} --data-dir {tmp_path}/in --output-dir {tmp_path}/{command.split()[0]}"
        )
    assert values(spark.read.json(f"{tmp_path}/validate"), "reason") == ["not_object"]
    assert values(spark.read.parquet(f"{tmp_path}/parse"), "kind") == [
        "quarantine",
        "reports",
        "reports",
    ]
    assert values(spark.read.parquet(f"{tmp_path}/ingest/active_reports"), "id") == [
        "1"
    ]


def test_deliver_monitor_train_and_score(run, spark, tmp_path):
    trip_reports = with_received_at(
        make_report("1", T0 + MINUTE * stop, laststopid=stop) for stop in range(10)
    )
    tables_arg = f"--tables-dir {write_tables(tmp_path, position_reports=trip_reports)}"
    run(
        f"deliver vehicle_state {tables_arg} --output-dir {tmp_path}/state --delivery first"
    )
    assert values(VehicleState(spark, f"{tmp_path}/state").read(), "laststopid") == [9]
    run(
        f"monitor service_sessions {tables_arg} --output-dir {tmp_path}/live --until drained --max-files 1"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/live/service_sessions"), "reports"
    ) == [10]
    run(
        f"train final_stop_eta {tables_arg} --model-dir {tmp_path}/model --before-ms {T0 + 10 * MINUTE}"
    )
    run(
        f"score final_stop_eta {tables_arg} --model-dir {tmp_path}/model --output-dir {tmp_path}/live --until caught-up"
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/live/final_stop_eta"), "predicted_ms")
        == [5 * MINUTE] * 9
    )


def test_listed_query_writes_results(run, spark, small_tables, tmp_path):
    assert "unknown_references" in run("list")
    run(
        f"query unknown_references --tables-dir {small_tables} --output-dir {tmp_path}/out"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_task_one_requires_bounding_box(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"run --task 1 --data-dir {tmp_path} --output-dir {tmp_path}/out")
    assert "needs a box" in capsys.readouterr().err
