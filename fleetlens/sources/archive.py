"""Replayable archive of raw messages, partitioned by receive date.

The landing folder has one file per message, so listing it quickly becomes more expensive than
reading it. The archive compacts the same messages into a few large files.
"""

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, when

from fleetlens.sources import storage
from fleetlens.sources.feed import list_empty_files
from fleetlens.sources.tables import file_stream_reader
from fleetlens.streaming.runtime import (
    Checkpoint,
    Flow,
    Sink,
    Streams,
    Until,
    run_resumable_stream,
)

ARCHIVE_COLUMNS = ("file_name", "received_at", "received_date", "message")
_ARCHIVE_SCHEMA = (
    "file_name string, received_at timestamp_ntz, message string, received_date date"
)
_EMPTY_FILE_SCHEMA = (
    "path string, file_name string, received_at timestamp_ntz, message string"
)

# Landing files are named after their receive time: yyyyMMddHHmmssSSSSSS.json.
_RECEIVE_TIME_PATTERN = r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{6})\.json$"


def _received_at(name_col: str, fallback_expr: str) -> Column:
    """Parse the UTC receive time from a file name, falling back to the timestamp ``fallback_expr``."""
    timestamp_str = regexp_replace(
        name_col, _RECEIVE_TIME_PATTERN, "$1-$2-$3 $4:$5:$6.$7"
    )
    parsed_ts = when(
        col(name_col).rlike(_RECEIVE_TIME_PATTERN), timestamp_str
    ).try_cast("timestamp_ntz")
    fallback_ts = expr(
        f"timestamp_ntz'1970-01-01' + unix_micros({fallback_expr}) * interval '0.000001' second"
    )
    return coalesce(parsed_ts, fallback_ts).alias("received_at")


def _record_empty_files(spark: SparkSession, data_dir: str, manifest_dir: str) -> None:
    """Append zero-byte files that arrived since the last call to the manifest in ``manifest_dir``."""
    manifest = (
        spark.read.schema(_EMPTY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(manifest_dir)
    )
    new_files = list_empty_files(spark, data_dir).join(manifest, "path", "left_anti")
    if not new_files.isEmpty():
        new_entries = new_files.select(
            "*", _received_at("file_name", "current_timestamp()")
        )
        storage.publish(
            spark, f"{manifest_dir}/{uuid.uuid4().hex}", new_entries.write.parquet
        )


def archive_folder(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    until: Until = Until.STOPPED,
    max_files: int | None = None,
) -> Streams:
    """Archive each file as it arrives in a message folder, storing its full text as ``message``.

    The receive time is parsed from the file name, falling back to the modification time. Spark's file
    sources skip zero-byte files, so these are discovered separately and ingested through a manifest table.
    Their receive time falls back to the discovery time instead.
    """
    manifest_dir = f"{checkpoint_dir}/empty-files"
    storage.make_folder(spark, manifest_dir)
    _record_empty_files(spark, data_dir, manifest_dir)
    manifest = (
        spark.readStream.schema(_EMPTY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(manifest_dir)
    )
    files = (
        file_stream_reader(spark, max_files)
        .option("recursiveFileLookup", True)
        .text(data_dir, wholetext=True)
    )
    received_at = _received_at(
        "_metadata.file_name", "_metadata.file_modification_time"
    )
    messages = files.select(
        "_metadata.file_name", received_at, col("value").alias("message")
    )
    streams = archive_feed(
        messages.unionByName(manifest.drop("path")), archive_dir, checkpoint_dir, until
    )
    if until == Until.STOPPED:
        streams.repeat(
            spark, lambda: _record_empty_files(spark, data_dir, manifest_dir)
        )
    return streams


def archive_feed(
    messages: DataFrame,
    archive_dir: str,
    checkpoint_dir: str,
    until: Until = Until.STOPPED,
) -> Streams:
    """Append a stream of ``file_name``, ``received_at``, ``message`` rows to the archive exactly once."""
    archive_df = messages.withColumn(
        "received_date", col("received_at").cast("date")
    ).select(*ARCHIVE_COLUMNS)
    sink = Sink(archive_dir, partition_by=["received_date"])
    return run_resumable_stream(
        Flow(archive_df), sink, Checkpoint(messages.sparkSession, checkpoint_dir), until
    )


def read_archive(
    spark: SparkSession, archive_dir: str, date: datetime.date | None = None
) -> DataFrame:
    """Read archived messages, optionally pruning to a single receive date partition."""
    archive_df = (
        spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive_dir).select(*ARCHIVE_COLUMNS)
    )
    return (
        archive_df if date is None else archive_df.filter(col("received_date") == date)
    )


def replay_messages(messages: DataFrame, data_dir: str) -> None:
    """Write stored messages to a message folder, one per line, as task input.

    They are published atomically in a new subfolder, so a running stream never reads a partial file.
    """
    replay_dir = f"{data_dir}/replay-{uuid.uuid4().hex}"
    storage.publish(
        messages.sparkSession, replay_dir, messages.select("message").write.text
    )
