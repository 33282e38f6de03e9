"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.functions import col

from fleetlens.jobs import ingest, monitors, predictions, tasks
from fleetlens.plans.catalog import all_plans
from fleetlens.session import build_session
from fleetlens.sources import archive, storage
from fleetlens.sources.feed import (
    ERROR_POLICIES,
    find_invalid_messages,
    scan_messages,
    store_parsed_feed,
)
from fleetlens.sources.results import FORMATS, write_results
from fleetlens.sources.tables import read_reports
from fleetlens.streaming.event_time import LATENESS_MS
from fleetlens.streaming.runtime import Until

_PATH_ARG_HELP = {
    "data": "the message folder",
    "tables": "the folder of input tables",
    "output": "the folder for the results",
    "archive": "the message archive",
    "checkpoint": "the folder for the job's progress",
    "model": "the saved model",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))


def _cmd_run(options: argparse.Namespace) -> None:
    """Answer one of the five core tasks, or all, over a message folder."""
    streams = tasks.run_task(
        build_session(),
        options.task,
        options.data_dir,
        options.output_dir,
        options.mode,
        options.bounding_box,
        on_error=options.on_error,
        fmt=options.format,
        print_limit=options.print_limit,
        until=options.until,
        max_files=options.max_files,
        lateness_ms=options.lateness_ms,
        max_ahead_ms=options.max_ahead_ms,
        buffer_size=options.buffer_size,
    )
    if streams is not None:
        streams.await_termination()


def _cmd_validate(options: argparse.Namespace) -> None:
    """List the messages that are malformed or lack a required field."""
    spark = build_session()
    invalid_messages = find_invalid_messages(scan_messages(spark, options.data_dir))
    storage.publish(
        spark,
        options.output_dir,
        partial(write_results, invalid_messages, fmt=options.format),
    )


def _cmd_parse(options: argparse.Namespace) -> None:
    """Turn a message folder into a table of reports, with the malformed messages in quarantine."""
    store_parsed_feed(
        scan_messages(build_session(), options.data_dir),
        options.output_dir,
        options.on_error,
    )


def _cmd_ingest(options: argparse.Namespace) -> None:
    """Keep a table of the active reports current from a growing message folder."""
    settings = {
        "on_error": options.on_error,
        "until": options.until,
        "max_files": options.max_files,
    }
    ingest.keep_active_reports(
        build_session(), options.data_dir, options.output_dir, **settings
    ).await_termination()


def _cmd_archive(options: argparse.Namespace) -> None:
    """Keep every landed message, verbatim, in the archive."""
    paths = (options.data_dir, options.archive_dir, options.checkpoint_dir)
    archive.archive_folder(
        build_session(), *paths, options.until, options.max_files
    ).await_termination()


def _cmd_replay(options: argparse.Namespace) -> None:
    """Land archived messages in a message folder again."""
    archive.replay_messages(
        archive.read_archive(build_session(), options.archive_dir, options.date),
        options.data_dir,
    )


def _cmd_deliver(options: argparse.Namespace) -> None:
    """Apply position reports to a stored table."""
    ingest.apply_deliveries(
        build_session(),
        options.name,
        options.tables_dir,
        options.output_dir,
        options.delivery,
    )


def _cmd_monitor(options: argparse.Namespace) -> None:
    """Run a live monitor over the growing table of position reports."""
    paths = (options.tables_dir, options.output_dir)
    watermark_options = {
        "lateness_ms": options.lateness_ms,
        "max_ahead_ms": options.max_ahead_ms,
    }
    job = monitors.MonitorJob(
        build_session(), options.name, *paths, **watermark_options
    )
    job.run(options.until, options.max_files).await_termination()


def _cmd_train(options: argparse.Namespace) -> None:
    """Train a model on the position reports and save it."""
    reports = read_reports(build_session(), options.tables_dir)
    if options.before_ms is not None:
        reports = reports.filter(col("lastupdate") < options.before_ms)
    predictions.train_model(options.name, reports, options.model_dir)


def _score(options: argparse.Namespace) -> None:
    """Score the growing table of position reports with a saved model."""
    paths = (options.tables_dir, options.model_dir, options.output_dir)
    predictions.keep_predictions(
        build_session(), options.name, *paths, options.until
    ).await_termination()


def _cmd_query(options: argparse.Namespace) -> None:
    """Save the result of a ready-made query."""
    spark = build_session()
    if storage.exists(spark, options.output_dir):
        raise FileExistsError(
            f"{options.output_dir} already exists; choose another output folder"
        )
    result = all_plans()[options.name](spark, options.tables_dir)
    storage.publish(
        spark, options.output_dir, partial(write_results, result, fmt=options.format)
    )


def _cmd_list(_: argparse.Namespace) -> None:
    """Name and describe the ready-made queries."""
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _parse_line_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _add_choice(
    command: argparse.ArgumentParser,
    flag: str,
    choices: Sequence,
    default: str,
    help_text: str,
) -> None:
    command.add_argument(
        flag, choices=choices, default=default, help=f"{help_text} (default: {default})"
    )


def _add_until(command: argparse.ArgumentParser) -> None:
    help_text = (
        "run until stopped, until caught up with the input, or until drained for good"
    )
    _add_choice(
        command,
        "--until",
        [until.value for until in Until],
        Until.STOPPED.value,
        help_text,
    )


def _add_max_files(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="files per micro-batch (default: all there are)",
    )


def _add_lateness(command: argparse.ArgumentParser) -> None:
    help_text = f"how long windows wait for reports that are out of order (default: {LATENESS_MS})"
    command.add_argument(
        "--lateness-ms", type=int, default=LATENESS_MS, metavar="MS", help=help_text
    )
    help_text = "let no report close windows that is dated further than this after its arrival (default: trust all)"
    command.add_argument("--max-ahead-ms", type=int, metavar="MS", help=help_text)


def _add_task_options(parser: argparse.ArgumentParser) -> None:
    task_ids = (tasks.ALL_TASKS, *tasks.TASKS)
    summaries = "; ".join(
        f"{task_id}: {task.summary}" for task_id, task in tasks.TASKS.items()
    )
    parser.add_argument(
        "--task", type=int, choices=task_ids, required=True, help=f"0: all; {summaries}"
    )
    _add_choice(
        parser, "--mode", tasks.MODES, "stream", "read the folder once, or follow it"
    )
    bounds = ("LAT_MIN", "LAT_MAX", "LNG_MIN", "LNG_MAX")
    parser.add_argument(
        "--bounding-box", nargs=4, type=float, metavar=bounds, help="for task 1"
    )
    _add_choice(parser, "--on-error", ERROR_POLICIES, "fail", "for malformed messages")
    _add_choice(parser, "--format", FORMATS, "text", "of the result files")
    help_text = "console lines per task and micro-batch (default: all)"
    parser.add_argument(
        "--print-limit", type=_parse_line_limit, metavar="N|all", help=help_text
    )
    help_text = "for task 3: report a change only once it is the oldest pair among N reports (default: at once)"
    parser.add_argument("--buffer-size", type=int, metavar="N", help=help_text)
    _add_max_files(parser)
    _add_lateness(parser)
    _add_until(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Analytics for transit vehicle telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *dir_kinds: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for kind in dir_kinds:
            subparser.add_argument(
                f"--{kind}-dir",
                f"--{kind}_dir",
                required=True,
                metavar="PATH",
                help=_PATH_ARG_HELP[kind],
            )
        return subparser

    _add_task_options(add_command("run", _cmd_run, "data", "output"))

    _add_choice(
        add_command("validate", _cmd_validate, "data", "output"),
        "--format",
        FORMATS,
        "text",
        "of the result files",
    )
    parse_cmd = add_command("parse", _cmd_parse, "data", "output")
    _add_choice(
        parse_cmd,
        "--on-error",
        ERROR_POLICIES,
        "drop",
        "fail, or drop malformed messages into quarantine",
    )

    ingest_cmd = add_command("ingest", _cmd_ingest, "data", "output")
    _add_choice(
        ingest_cmd, "--on-error", ERROR_POLICIES, "fail", "for malformed messages"
    )
    _add_max_files(ingest_cmd)
    _add_until(ingest_cmd)

    archive_cmd = add_command("archive", _cmd_archive, "data", "archive", "checkpoint")
    _add_max_files(archive_cmd)
    _add_until(archive_cmd)
    replay_cmd = add_command("replay", _cmd_replay, "archive", "data")
    replay_cmd.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="one receive date (default: all)",
    )

    deliver_cmd = add_command("deliver", _cmd_deliver, "tables", "output")
    deliver_cmd.add_argument("name", choices=ingest.STORED_TABLES)
    deliver_cmd.add_argument(
        "--delivery",
        help="apply all reports under this name (default: one delivery per date)",
    )

    monitor_cmd = add_command("monitor", _cmd_monitor, "tables", "output")
    monitor_cmd.add_argument("name", choices=monitors.MONITORS)
    _add_max_files(monitor_cmd)
    _add_lateness(monitor_cmd)
    _add_until(monitor_cmd)

    train_cmd = add_command("train", _cmd_train, "tables", "model")
    train_cmd.add_argument("name", choices=predictions.PREDICTORS)
    train_cmd.add_argument(
        "--before-ms",
        type=int,
        metavar="EPOCH_MS",
        help="learn only from earlier reports",
    )
    score_cmd = add_command("score", _score, "tables", "model", "output")
    score_cmd.add_argument("name", choices=predictions.PREDICTORS)
    _add_until(score_cmd)

    query_cmd = add_command("query", _cmd_query, "tables", "output")
    query_cmd.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="see the command 'list'"
    )
    _add_choice(query_cmd, "--format", FORMATS, "parquet", "of the result files")
    add_command("list", _cmd_list)
    return parser
