"""Start, stop and resume streaming queries with exactly-once output."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.session import run_concurrently
from fleetlens.sources import storage
from fleetlens.sources.results import read_results, write_results
from fleetlens.sources.tables import empty_table
from fleetlens.streaming.event_time import END_OF_TIME_MS

POLL_INTERVAL = "10 seconds"

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


class Until(StrEnum):
    """The run mode, which determines when a stream terminates.

    ``STOPPED`` polls for new files every 10 s until it is stopped. ``CAUGHT_UP`` processes the available
    files and keeps open windows for the next run. ``DRAINED`` processes them and then signals the end
    of the feed, which flushes all pending output. A drained stream cannot be resumed.
    """

    STOPPED = "stopped"
    CAUGHT_UP = "caught-up"
    DRAINED = "drained"


@dataclass(frozen=True)
class MicroBatchStep:
    """A batch transformation applied to each micro-batch, with a state table persisted between batches.

    ``run`` takes the micro-batch and the state table, initially empty, and returns the results and
    the updated state. This replaces per-key Python state, which would send a vehicle's entire
    backlog to one task. Empty micro-batches are skipped.
    """

    run: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
    result_schema: str
    carried_schema: str


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame with an optional final micro-batch step and query-specific Spark settings."""

    rows: DataFrame
    step: MicroBatchStep | None = None
    settings: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Sink:
    """An output destination. ``after_batch`` is called with each new output folder, for example to print it."""

    path: str
    fmt: str = "parquet"
    partition_by: Sequence[str] = ()
    after_batch: Callable[[str], None] | None = None


class Checkpoint:
    """The checkpoint folder that stores a stream's progress, state and ticks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def ticks(self) -> DataFrame:
        """Return the stream of ``tick_ms`` values written by :meth:`tick`."""
        storage.make_folder(self.spark, f"{self.path}/ticks")
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return reader.text(f"{self.path}/ticks").selectExpr(
            "cast(value AS bigint) AS tick_ms"
        )

    def tick(self, tick_ms: int) -> None:
        """Advance event time to ``tick_ms`` so that windows close while the feed is idle."""
        folder = f"{self.path}/ticks/{tick_ms}"
        if not storage.exists(self.spark, folder):
            storage.publish(
                self.spark,
                folder,
                lambda path: storage.write_text(
                    self.spark, f"{path}/tick", str(tick_ms)
                ),
            )

    def is_draining(self) -> bool:
        """Return whether draining has started."""
        return storage.exists(self.spark, f"{self.path}/draining")

    def require_usable(self, sink: Sink, until: Until) -> None:
        """Raise if the run would drop its reports as late or mix its output with another job's."""
        if storage.exists(self.spark, f"{self.path}/drained"):
            raise RuntimeError(
                f"the stream of {self.path} was drained; any further report would be late"
            )
        if until != Until.DRAINED and self.is_draining():
            raise RuntimeError(
                f"the stream of {self.path} is being drained; it can only be drained again"
            )
        if not storage.exists(self.spark, f"{self.path}/progress") and storage.glob(
            self.spark, sink.path, "*"
        ):
            raise FileExistsError(
                f"{sink.path} holds output that does not belong to {self.path}"
            )

    def start_draining(self, end_ms: int) -> None:
        """Mark the stream as draining and advance event time to ``end_ms``."""
        storage.make_folder(self.spark, f"{self.path}/draining")
        self.tick(end_ms)

    def mark_drained(self) -> None:
        """Record that the stream has terminated permanently."""
        storage.make_folder(self.spark, f"{self.path}/drained")


class Streams:
    """A group of streaming queries awaited and stopped together. As a context manager, stops them on exit."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []
        self._draining: list[Checkpoint] = []

    def start(
        self,
        flow: Flow,
        sink: Sink,
        checkpoint: Checkpoint,
        until: Until = Until.STOPPED,
        end_ms: int = END_OF_TIME_MS,
    ) -> None:
        """Start a stream in this group, resuming from the checkpoint if it has been used.

        Draining advances event time to ``end_ms`` in the same micro-batch as the available files, so the
        source must not limit its batch size. State uses RocksDB unless the session configures a provider.
        """
        spark = checkpoint.spark
        checkpoint.require_usable(sink, until)
        storage.make_folder(spark, sink.path)
        if until == Until.DRAINED:
            checkpoint.start_draining(end_ms)
            self._draining.append(checkpoint)
        trigger = (
            {"processingTime": POLL_INTERVAL}
            if until == Until.STOPPED
            else {"availableNow": True}
        )
        writer = _build_writer(flow, sink, checkpoint).option(
            "checkpointLocation", f"{checkpoint.path}/progress"
        )
        # Every state partition writes files in every micro-batch, so default to one partition per core.
        partition_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with _apply_default_settings(
            spark, flow.settings | _ROCKSDB_STATE_CONF | partition_conf
        ):
            self.queries.append(writer.trigger(**trigger).start())

    def repeat(self, spark: SparkSession, action: Callable[[], None]) -> None:
        """Run ``action`` every poll interval until the streams are stopped. If it fails, the whole group fails."""
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = rate_stream.writeStream.foreachBatch(lambda *_: action()).trigger(
            processingTime=POLL_INTERVAL
        )
        self.queries.append(
            writer.option(
                "checkpointLocation", storage.create_session_folder(spark, "polls")
            ).start()
        )

    def await_termination(self) -> None:
        """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
        with self:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
            for checkpoint in self._draining:
                checkpoint.mark_drained()

    def stop(self) -> None:
        """Stop all streams. Each can be resumed from its checkpoint."""
        self._draining = []
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, *_) -> None:
        self.stop()


def run_resumable_stream(
    flow: Flow,
    sink: Sink,
    checkpoint: Checkpoint,
    until: Until = Until.STOPPED,
    **options,
) -> Streams:
    """Run a single stream. Returns immediately with ``Until.STOPPED``, and otherwise blocks until it terminates."""
    streams = Streams()
    streams.start(flow, sink, checkpoint, until, **options)
    if until != Until.STOPPED:
        streams.await_termination()
    return streams


def read_output(spark: SparkSession, flow: Flow, path: str) -> DataFrame:
    """Read all rows that a flow has written to a Parquet sink so far."""
    if flow.step is None:
        return (
            spark.read.schema(flow.rows.schema).parquet(path).select(*flow.rows.columns)
        )
    return read_results(spark, path, flow.step.result_schema, "parquet")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set, so a starting query inherits them when it clones the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _build_writer(flow: Flow, sink: Sink, checkpoint: Checkpoint) -> DataStreamWriter:
    writer = flow.rows.writeStream.outputMode("append")
    if flow.step is None and sink.fmt == "parquet" and sink.after_batch is None:
        return (
            writer.format("parquet")
            .partitionBy(*sink.partition_by)
            .option("path", sink.path)
        )
    if sink.partition_by:
        raise ValueError(
            "only a plain Parquet sink of a flow without a step can be partitioned"
        )
    return writer.foreachBatch(_BatchWriter(flow.step, sink, checkpoint))


class _BatchWriter:
    """An idempotent ``foreachBatch`` handler that writes each micro-batch to a folder named by its batch ID.

    After a failure, Spark retries the micro-batch with the same ID. Folders are published
    atomically and never rewritten, so a retry writes only what is missing.
    """

    def __init__(
        self, step: MicroBatchStep | None, sink: Sink, checkpoint: Checkpoint
    ) -> None:
        self._step = step
        self._sink = sink
        self._checkpoint = checkpoint
        self._spark = checkpoint.spark
        self._carried = storage.FolderTracker(checkpoint.spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._step is not None:
            self._run_step(batch, batch_id)
        elif not self._publish(batch, batch_id):
            # Stateful operators commit their state only if the micro-batch is evaluated.
            batch.write.format("noop").mode("append").save()

    def _run_step(self, batch: DataFrame, batch_id: int) -> None:
        previous_ids = [
            state_id for state_id in self._carried_numbers() if state_id < batch_id
        ]
        with storage.scratch_folder(self._spark, "micro-batch") as scratch_dir:
            # Materialize the input: steps read it repeatedly, and AQE works only outside the stream's own session.
            batch.write.parquet(f"{scratch_dir}/input")
            input_df = self._spark.read.schema(batch.schema.toDDL()).parquet(
                f"{scratch_dir}/input"
            )
            if input_df.isEmpty():
                return
            results, new_state = self._step.run(
                input_df, self._read_carried(previous_ids[-1] if previous_ids else None)
            )
            run_concurrently(
                self._spark,
                lambda: self._publish(results, batch_id),
                lambda: self._carry(new_state, batch_id),
            )
        for obsolete_id in previous_ids[:-1]:
            self._carried.discard(self._carry_path(obsolete_id))

    def _carry_path(self, batch_id: int) -> str:
        return f"{self._checkpoint.path}/carried/{batch_id}"

    def _carried_numbers(self) -> list[int]:
        folders = storage.glob(self._spark, self._checkpoint.path, "carried/[0-9]*")
        return sorted(int(folder.rpartition("/")[2]) for folder in folders)

    def _read_carried(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return empty_table(self._spark, self._step.carried_schema)
        return self._spark.read.schema(self._step.carried_schema).parquet(
            self._carry_path(batch_id)
        )

    def _carry(self, rows: DataFrame, batch_id: int) -> None:
        if not storage.exists(self._spark, self._carry_path(batch_id)):
            self._carried.publish(self._carry_path(batch_id), rows.write.parquet)

    def _publish(self, results: DataFrame, batch_id: int) -> bool:
        folder = f"{self._sink.path}/batch-{batch_id:09d}"
        if storage.exists(self._spark, folder):
            return False
        storage.publish(
            self._spark,
            folder,
            lambda path: write_results(results, path, self._sink.fmt),
        )
        if self._sink.after_batch is not None:
            self._sink.after_batch(folder)
        return True
