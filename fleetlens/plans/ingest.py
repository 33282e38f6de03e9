"""Ingestion plans for raw messages: parsing, validation, archiving and incremental table loads.

Plans that write output take an output directory. If it is omitted, the output lasts only as long as the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from fleetlens.functions.clock import epoch_micros
from fleetlens.jobs.ingest import (
    apply_deliveries,
    keep_active_reports,
    read_active_reports,
)
from fleetlens.sources import archive, feed, storage
from fleetlens.sources.tables import read_table, stream_table
from fleetlens.streaming.runtime import (
    Checkpoint,
    Flow,
    Sink,
    Until,
    read_output,
    run_resumable_stream,
)


def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored messages into a directory and read its lines as a batch."""
    data_dir = storage.create_session_folder(spark, "messages")
    archive.replay_messages(read_table(spark, tables_dir, "feed_messages"), data_dir)
    return feed.scan_feed(spark, data_dir).select("message")


def stream_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored messages into a directory, stream its lines to a table and return that table."""
    output_dir = storage.create_session_folder(spark, "message-lines")
    sink = Sink(f"{output_dir}/table")
    checkpoint = Checkpoint(spark, f"{output_dir}/checkpoint")
    with storage.scratch_folder(spark, "messages") as data_dir:
        archive.replay_messages(
            read_table(spark, tables_dir, "feed_messages"), data_dir
        )
        flow = Flow(feed.stream_feed(spark, data_dir).select("message"))
        run_resumable_stream(flow, sink, checkpoint, Until.CAUGHT_UP)
    return read_output(spark, flow, sink.path)


def parse_feed(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """Parse and store the messages as typed reports, quarantine malformed ones, and return the reports."""
    output_dir = (
        output_dir or f"{storage.create_session_folder(spark, 'parsed-feed')}/output"
    )
    feed.store_parsed_feed(
        read_table(spark, tables_dir, "feed_messages"), output_dir, on_error
    )
    return feed.read_parsed_reports(spark, output_dir)


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return messages that are malformed or missing a field required by a task, with the failure reason."""
    return feed.find_invalid_messages(read_table(spark, tables_dir, "feed_messages"))


def archive_feed_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new messages into the archive and return its contents."""
    output_dir = output_dir or storage.create_session_folder(spark, "archive")
    messages = stream_table(spark, tables_dir, "feed_messages")
    archive.archive_feed(
        messages, f"{output_dir}/archive", f"{output_dir}/checkpoint", Until.CAUGHT_UP
    )
    return archive.read_archive(spark, f"{output_dir}/archive")


def resume_active_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the active reports table with a stream that stops about halfway and resumes from its checkpoint."""
    messages = read_table(spark, tables_dir, "feed_messages").withColumn(
        "at_us", epoch_micros("received_at")
    )
    in_first_half = (
        col("at_us") <= messages.agg(percentile_approx("at_us", 0.5, 100)).first()[0]
    )
    output_dir = storage.create_session_folder(spark, "active-reports")
    with storage.own_folder(spark, "messages") as data_dir:
        for batch_filter in (in_first_half, ~in_first_half):
            archive.replay_messages(messages.filter(batch_filter), data_dir)
            keep_active_reports(
                spark, data_dir, output_dir, on_error="drop", until=Until.CAUGHT_UP
            )
    return read_active_reports(spark, output_dir)


def _apply_daily_deliveries(
    spark: SparkSession, tables_dir: str, kind: str, output_dir: str | None
) -> DataFrame:
    return apply_deliveries(
        spark,
        kind,
        tables_dir,
        output_dir or storage.create_session_folder(spark, kind),
    )


def vehicle_state_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each vehicle's latest report into a state table, one receive date at a time."""
    return _apply_daily_deliveries(spark, tables_dir, "vehicle_state", output_dir)


def report_history_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge reports into a history table keyed by vehicle and event time, one receive date at a time."""
    return _apply_daily_deliveries(spark, tables_dir, "report_history", output_dir)


def line_day_incremental_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the table of daily delay metrics per line, one receive date at a time."""
    return _apply_daily_deliveries(spark, tables_dir, "line_days", output_dir)
