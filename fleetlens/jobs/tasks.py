"""Run the five core tasks on a message directory in batch or streaming mode, with file and console output."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis

from fleetlens.functions import rendering
from fleetlens.jobs.ingest import keep_active_reports, read_active_reports
from fleetlens.operators import cadence, delays
from fleetlens.operators.filters import (
    Box,
    active_vehicles,
    filter_at_final_stop,
    vehicles_in_box,
)
from fleetlens.operators.timeline import CONTENT_ORDER
from fleetlens.schema import (
    DELAY_RANGE_SCHEMA,
    GAP_EXTREMES_SCHEMA,
    RANKED_IMPROVEMENT_SCHEMA,
    REPORT_SCHEMA,
)
from fleetlens.session import run_concurrently
from fleetlens.sources import storage
from fleetlens.sources.feed import ERROR_POLICIES, parse_feed, scan_feed, stream_feed
from fleetlens.sources.results import (
    FORMATS,
    print_results,
    read_results,
    write_results,
)
from fleetlens.streaming.event_time import LATENESS_MS, flag_future_timestamps
from fleetlens.streaming.runtime import Checkpoint, Flow, Sink, Streams, Until
from fleetlens.streaming.tasks import (
    stream_delay_extremes,
    stream_gap_extremes,
    stream_ranked_improvements,
    stream_settled_improvements,
)

ALL_TASKS = 0
MODES = ("batch", "stream")


@dataclass(frozen=True)
class Task:
    """Definition of a query over active vehicle reports.

    ``batch`` takes the reports and the bounding box. Stateful tasks also define ``stream``, which
    takes the reports, ``ticks`` and ``lateness_ms``. ``rereads`` lists the columns that the batch query
    scans more than once; they are materialized so that the JSON is parsed only once.
    """

    summary: str
    schema: str
    batch: Callable[[DataFrame, Box | None], DataFrame]
    render: Callable[[DataFrame], DataFrame]
    stream: Callable[..., Flow] | None = None
    print_order: tuple[str, ...] = ()
    rereads: tuple[str, ...] = ()


TASKS = {
    1: Task(
        summary="reports inside a rectangle",
        schema=REPORT_SCHEMA,
        batch=lambda reports, box: vehicles_in_box(reports, *box),
        render=rendering.render_positions,
    ),
    2: Task(
        summary="trolleybuses at their final stop",
        schema=REPORT_SCHEMA,
        batch=lambda reports, box: filter_at_final_stop(reports),
        render=rendering.render_final_stops,
    ),
    3: Task(
        summary="vehicles that cut their delay, best first every 10 s",
        schema=RANKED_IMPROVEMENT_SCHEMA,
        batch=lambda reports, box: delays.rank_improvements(
            delays.delay_improvements(delays.delay_changes(reports))
        ),
        stream=stream_ranked_improvements,
        render=rendering.render_improvements,
        print_order=("window_start", "rank"),
        rereads=("id", *CONTENT_ORDER),
    ),
    4: Task(
        summary="least and greatest delay of the last 3 minutes, every 10 s",
        schema=f"window_start string, window_end string, {DELAY_RANGE_SCHEMA}",
        batch=lambda reports, box: delays.format_window_bounds(
            delays.delay_extremes(reports)
        ),
        stream=lambda reports, **kwargs: Flow(
            delays.format_window_bounds(stream_delay_extremes(reports, **kwargs).rows)
        ),
        render=rendering.render_delay_extremes,
        print_order=("window_start",),
    ),
    5: Task(
        summary="shortest and longest gap within each vehicle's last 10 reports",
        schema=GAP_EXTREMES_SCHEMA,
        batch=lambda reports, box: cadence.report_gap_extremes(reports),
        stream=lambda reports, **kwargs: stream_gap_extremes(reports),
        render=rendering.render_gap_extremes,
        rereads=("id", "lastupdate"),
    ),
}


def _build_buffered_improvements_task(buffer_size: int) -> Task:
    """Build a variant of task 3 that buffers changes which late-arriving reports could still invalidate."""
    delays.validate_buffer_size(buffer_size)

    def rank_settled_improvements(reports: DataFrame, _: Box | None) -> DataFrame:
        settled_changes = delays.settled_delay_changes(reports, buffer_size).drop("seq")
        return delays.rank_improvements(delays.delay_improvements(settled_changes))

    return replace(
        TASKS[3],
        batch=rank_settled_improvements,
        stream=partial(stream_settled_improvements, buffer_size=buffer_size),
    )


def run_task(
    spark: SparkSession,
    task: int,
    data_dir: str,
    output_dir: str,
    mode: str = "batch",
    box: Box | None = None,
    *,
    on_error: str = "fail",
    fmt: str = "text",
    print_limit: int | None = None,
    until: Until = Until.STOPPED,
    max_files: int | None = None,
    lateness_ms: int = LATENESS_MS,
    max_ahead_ms: int | None = None,
    buffer_size: int | None = None,
) -> Streams | None:
    """Run one task, or all five if ``task`` is 0, on the active reports in ``data_dir``.

    Results are written to ``<output_dir>/task<N>`` and printed to the console, optionally capped at
    ``print_limit`` lines per task and micro-batch. All arguments are validated before anything is written.
    If ``buffer_size`` is set, task 3 emits a change only once it is the oldest pair among that many reports.

    Batch mode reads the directory once and fails if results already exist. Streaming mode uses ``until``
    as its stop condition and returns a handle to the streams. It checkpoints to ``<output_dir>/_checkpoints``,
    so rerunning with the same arguments resumes the job. ``max_files`` limits the files per micro-batch.
    Tasks 3 and 4 keep each window open for ``lateness_ms`` to accept out-of-order reports. If
    ``max_ahead_ms`` is set, reports timestamped further than that into the future do not close windows.
    """
    _validate_choice("task", task, (ALL_TASKS, *TASKS))
    _validate_choice("mode", mode, MODES)
    _validate_choice("on_error", on_error, ERROR_POLICIES)
    _validate_choice("fmt", fmt, FORMATS)
    _validate_choice("until", until, tuple(map(str, Until)))
    if min(print_limit or 0, lateness_ms, max_ahead_ms or 0) < 0:
        raise ValueError(
            "print_limit, lateness_ms and max_ahead_ms must not be negative"
        )
    tasks = (
        TASKS
        if buffer_size is None
        else TASKS | {3: _build_buffered_improvements_task(buffer_size)}
    )
    task_ids = list(TASKS) if task == ALL_TASKS else [task]
    if 1 in task_ids and box is None:
        raise ValueError("task 1 needs a box")
    selected_tasks = {task_id: tasks[task_id] for task_id in task_ids}
    runner = _TaskRunner(
        spark,
        selected_tasks,
        data_dir,
        output_dir,
        box and Box(*box),
        on_error,
        fmt,
        print_limit,
    )
    return (
        runner.batch()
        if mode == "batch"
        else runner.stream(until, max_files, lateness_ms, max_ahead_ms)
    )


def run_all_tasks(
    spark: SparkSession, data_dir: str, output_dir: str, mode: str, box: Box, **options
) -> Streams | None:
    """Run all five tasks concurrently, parsing messages only once. Accepts the options of :func:`run_task`.

    In streaming mode, the tasks read ``<output_dir>/active_reports``, written by a separate ingestion stream.
    ``max_files`` rate-limits only that stream; each task reads everything written since its last micro-batch.
    """
    return run_task(spark, ALL_TASKS, data_dir, output_dir, mode, box, **options)


def task_results(
    spark: SparkSession, task: int, output_dir: str, fmt: str = "text"
) -> DataFrame:
    """Read the results a task has written so far and add the formatted ``line`` column."""
    return TASKS[task].render(
        read_results(spark, _task_output_dir(output_dir, task), TASKS[task].schema, fmt)
    )


def _validate_choice(name: str, value: object, choices: tuple) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {choices}, not {value!r}")


def _task_output_dir(output_dir: str, task: int) -> str:
    return f"{output_dir}/task{task}"


@dataclass(frozen=True)
class _TaskRunner:
    spark: SparkSession
    tasks: dict[int, Task]
    data_dir: str
    output_dir: str
    box: Box | None
    on_error: str
    fmt: str
    print_limit: int | None

    def batch(self) -> None:
        for path in (
            _task_output_dir(self.output_dir, task_id) for task_id in self.tasks
        ):
            if storage.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} already holds results; choose another output folder"
                )
        reports = active_vehicles(
            parse_feed(scan_feed(self.spark, self.data_dir), self.on_error)
        )
        reused_cols = (
            reports.columns
            if len(self.tasks) > 1
            else self.tasks[min(self.tasks)].rereads
        )
        with storage.scratch_folder(self.spark, "reports"):
            if reused_cols:
                reports = storage.materialize(reports.select(*reused_cols))
            run_concurrently(
                self.spark,
                *(partial(self._answer, task_id, reports) for task_id in self.tasks),
            )
        for task_id in self.tasks:
            self._print(task_id, _task_output_dir(self.output_dir, task_id))

    def _answer(self, task_id: int, reports: DataFrame) -> None:
        with storage.scratch_folder(self.spark, f"task{task_id}"):
            write = partial(
                write_results,
                self.tasks[task_id].batch(reports, self.box),
                fmt=self.fmt,
            )
            storage.publish(
                self.spark, _task_output_dir(self.output_dir, task_id), write
            )

    def stream(
        self,
        until: Until,
        max_files: int | None,
        lateness_ms: int,
        max_ahead_ms: int | None,
    ) -> Streams:
        outputs = {task_id: self._outlet(task_id) for task_id in self.tasks}
        for sink, checkpoint in outputs.values():
            checkpoint.require_usable(sink, until)
        if until == Until.DRAINED and max_files is not None:
            if not any(checkpoint.is_draining() for _, checkpoint in outputs.values()):
                self.stream(Until.CAUGHT_UP, max_files, lateness_ms, max_ahead_ms)
            max_files = None
        reports, streams = self._follow_feed(until, max_files)
        if max_ahead_ms is not None:
            reports = flag_future_timestamps(
                reports, max_ahead_ms, unix_millis(current_timestamp())
            )
        try:
            for task_id, (sink, checkpoint) in outputs.items():
                flow = self._flow(self.tasks[task_id], reports, checkpoint, lateness_ms)
                streams.start(flow, sink, checkpoint, until)
        except BaseException:
            streams.stop()
            raise
        if until != Until.STOPPED:
            streams.await_termination()
        return streams

    def _flow(
        self, task: Task, reports: DataFrame, checkpoint: Checkpoint, lateness_ms: int
    ) -> Flow:
        if task.stream is None:
            return Flow(task.batch(reports, self.box))
        return task.stream(reports, ticks=checkpoint.ticks(), lateness_ms=lateness_ms)

    def _outlet(self, task_id: int) -> tuple[Sink, Checkpoint]:
        # Single-task and all-task runs read different source files, so they need separate checkpoints.
        checkpoint_name = (
            f"task{task_id}" if len(self.tasks) == 1 else f"all/task{task_id}"
        )
        sink = Sink(
            _task_output_dir(self.output_dir, task_id),
            self.fmt,
            after_batch=partial(self._print, task_id),
        )
        return sink, Checkpoint(
            self.spark, f"{self.output_dir}/_checkpoints/{checkpoint_name}"
        )

    def _follow_feed(
        self, until: Until, max_files: int | None
    ) -> tuple[DataFrame, Streams]:
        """Return the active report stream and the shared ingestion job (an empty handle for a single task)."""
        if len(self.tasks) == 1:
            storage.make_folder(self.spark, self.data_dir)
            messages = stream_feed(self.spark, self.data_dir, max_files)
            return active_vehicles(parse_feed(messages, self.on_error)), Streams()
        until = Until.CAUGHT_UP if until == Until.DRAINED else until
        options = {"on_error": self.on_error, "until": until, "max_files": max_files}
        ingest_streams = keep_active_reports(
            self.spark, self.data_dir, self.output_dir, **options
        )
        return (
            read_active_reports(self.spark, self.output_dir, as_stream=True),
            ingest_streams,
        )

    def _print(self, task_id: int, path: str) -> None:
        task = self.tasks[task_id]
        df = read_results(self.spark, path, task.schema, self.fmt)
        if task.print_order:
            df = df.orderBy(*task.print_order)
            df = df if self.print_limit is None else df.limit(self.print_limit + 1)
        print_results(task.render(df), self.print_limit)
