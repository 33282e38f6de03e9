"""Ingestion jobs that update tables from streaming messages or batch deliveries of reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.analytics.warehouse import LineDaySummary, ReportHistory, VehicleState
from fleetlens.operators.filters import active_vehicles
from fleetlens.schema import REPORT_SCHEMA
from fleetlens.sources import storage
from fleetlens.sources.deliveries import iter_pending_deliveries
from fleetlens.sources.feed import parse_feed, stream_feed
from fleetlens.sources.tables import read_reports
from fleetlens.streaming.runtime import (
    Checkpoint,
    Flow,
    Sink,
    Streams,
    Until,
    run_resumable_stream,
)

STORED_TABLES = {
    "vehicle_state": VehicleState,
    "report_history": ReportHistory,
    "line_days": LineDaySummary,
}


def keep_active_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    on_error: str = "fail",
    until: Until = Until.STOPPED,
    max_files: int | None = None,
) -> Streams:
    """Stream active reports from ``data_dir`` into the Parquet table ``<output_dir>/active_reports``.

    Downstream jobs can then read typed columns instead of parsing the JSON again. Rerunning with the
    same arguments resumes from the checkpoint with exactly-once output.
    """
    storage.make_folder(spark, data_dir)
    reports = active_vehicles(
        parse_feed(stream_feed(spark, data_dir, max_files), on_error)
    )
    checkpoint = Checkpoint(spark, f"{output_dir}/_checkpoints/active_reports")
    return run_resumable_stream(
        Flow(reports), Sink(f"{output_dir}/active_reports"), checkpoint, until
    )


def read_active_reports(
    spark: SparkSession, output_dir: str, *, as_stream: bool = False
) -> DataFrame:
    """Read the table written by :func:`keep_active_reports`, excluding uncommitted micro-batches."""
    reader = spark.readStream if as_stream else spark.read
    return reader.schema(REPORT_SCHEMA).parquet(f"{output_dir}/active_reports")


def apply_deliveries(
    spark: SparkSession,
    table_name: str,
    tables_dir: str,
    output_dir: str,
    delivery: str | None = None,
) -> DataFrame:
    """Apply the position reports in ``tables_dir`` to one of the :data:`STORED_TABLES` and return the updated table.

    If ``delivery`` is set, all reports form one delivery with that name, which is skipped if already applied.
    Otherwise, reports are batched by receive date, and only new rows are applied for previously loaded dates.
    """
    table = STORED_TABLES[table_name](spark, output_dir)
    reports = read_reports(spark, tables_dir)
    for name, df in (
        iter_pending_deliveries(reports, table.deliveries())
        if delivery is None
        else [(delivery, reports)]
    ):
        table.apply(name, df)
    return table.read()
