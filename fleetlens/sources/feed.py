"""Read the raw feed of single-line JSON messages and parse it into flat reports."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    size,
    when,
)

from fleetlens.operators.filters import is_active
from fleetlens.schema import GEOMETRY_KEYS, REPORT_FIELDS, REPORT_SCHEMA, WIRE_SCHEMA
from fleetlens.sources import storage
from fleetlens.sources.tables import file_stream_reader

ERROR_POLICIES = ("fail", "drop")

# Fields required by at least one of the five tasks.
REQUIRED_FIELDS = (
    "delay",
    "finalstopid",
    "id",
    "isinactive",
    "laststopid",
    "lastupdate",
    "lat",
    "lng",
    "vtype",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read all files under a folder, with one ``file_name``, ``message`` row per line."""
    return _select_message_columns(
        spark.read.option("recursiveFileLookup", True).text(data_dir)
    )


def stream_feed(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Like :func:`scan_feed`, but stream existing and new files, up to ``max_files`` per micro-batch."""
    return _select_message_columns(
        file_stream_reader(spark, max_files)
        .option("recursiveFileLookup", True)
        .text(data_dir)
    )


def list_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``path``, ``file_name`` and an empty ``message`` for each zero-byte file under a folder.

    Spark lists these files but never reads them, so they are found by subtracting scanned paths from listed paths.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(data_dir)
    )
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    # Strip the URI scheme, which the listing and the scan format differently.
    path_col = regexp_replace("path", r"^\w+:/+", "").alias("path")
    empty_files = listed_paths.select(path_col).subtract(
        files.selectExpr("_metadata.file_path AS path").select(path_col)
    )
    return empty_files.selectExpr(
        "path", "substring_index(path, '/', -1) AS file_name", "'' AS message"
    )


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`scan_feed`, but include one empty message for each zero-byte file."""
    return scan_feed(spark, data_dir).unionByName(
        list_empty_files(spark, data_dir).drop("path")
    )


def _select_message_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("_metadata.file_name AS file_name", "value AS message")


def _parse_with_envelope(schema: str) -> Column:
    """Parse ``message`` as the only element of an array inside a JSON envelope.

    On its own, ``from_json`` stops after the first JSON value and ignores trailing content.
    Inside the envelope, trailing content causes a syntax error or drops the final ``length`` field.
    """
    envelope_json = expr(
        """concat('{"body":[', message, '],"length":', octet_length(message), '}')"""
    )
    return from_json(
        envelope_json,
        f"body array<struct<{schema}>>, length int, error string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: Column) -> Column:
    is_valid = envelope["error"].isNull() & (
        envelope["length"] == octet_length("message")
    )
    return when(is_valid & (size(envelope["body"]) == 1), envelope["body"][0])


def message_time() -> Column:
    """Extract ``lastupdate`` from ``message``, or null if it is unavailable."""
    return _unwrap_envelope(
        _parse_with_envelope("attributes struct<lastupdate bigint>")
    )["attributes"]["lastupdate"]


def _prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not each re-evaluate ``column``."""
    return explode(array(column))


def _decode(messages: DataFrame, on_error: str) -> DataFrame:
    """Add the parsed message as a ``wire`` struct. Malformed messages give null or fail, per ``on_error``."""
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}, not {on_error!r}")
    parsed_df = messages.withColumn(
        "envelope", _prevent_pushdown(_parse_with_envelope(WIRE_SCHEMA))
    )
    wire = _unwrap_envelope(col("envelope"))
    if on_error == "fail":
        error_message = concat_ws(" ", lit("malformed message in"), "file_name")
        wire = _prevent_pushdown(coalesce(wire, raise_error(error_message)))
    return parsed_df.withColumn("wire", wire).drop("envelope")


def _flatten_field_exprs() -> list[str]:
    geometry_paths = {field: f"geometry.{key}" for field, key in GEOMETRY_KEYS.items()}
    return [
        f"wire.{geometry_paths.get(field, 'attributes.' + field)} AS {field}"
        for field in REPORT_FIELDS
    ]


def parse_feed(
    messages: DataFrame, on_error: str = "fail", passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``file_name``, ``message`` rows into the 17 report fields, preceded by ``passthrough_cols``.

    A message is malformed if it is not exactly one JSON object or a field has the wrong type. Malformed
    messages fail the job, or are dropped with ``on_error="drop"``. Missing keys become nulls and unknown
    keys are ignored. Supports batch and streaming DataFrames.
    """
    return (
        _decode(messages, on_error)
        .filter("wire IS NOT NULL")
        .selectExpr(*passthrough_cols, *_flatten_field_exprs())
    )


def store_parsed_feed(
    messages: DataFrame, output_dir: str, on_error: str = "drop"
) -> None:
    """Write typed reports to ``kind=reports`` and malformed messages, verbatim, to ``kind=quarantine``.

    Both come from one pass over the messages. With ``on_error="fail"``, a malformed message fails
    the job and nothing is written.
    """
    classified_df = _decode(messages, on_error).selectExpr(
        "if(wire IS NULL, 'quarantine', 'reports') AS kind",
        "file_name",
        "if(wire IS NULL, message, NULL) AS message",
        *_flatten_field_exprs(),
    )
    storage.publish(
        messages.sparkSession,
        output_dir,
        classified_df.write.partitionBy("kind").parquet,
    )


def read_parsed_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the reports written by :func:`store_parsed_feed`, with their source file names."""
    return _read_kind(spark, output_dir, "reports", REPORT_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The malformed messages that :func:`store_parsed_feed` set aside, each with its file name."""
    return _read_kind(spark, output_dir, "quarantine", "message string")


def _read_kind(
    spark: SparkSession, output_dir: str, kind: str, schema: str
) -> DataFrame:
    df = spark.read.schema(f"file_name string, {schema}, kind string").parquet(
        output_dir
    )
    return df.filter(col("kind") == kind).drop("kind")


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return ``file_name``, ``reason`` and ``missing_fields`` for messages that are malformed or lack a required field.

    The reason is the first match among ``empty``, ``not_object``, ``mistyped`` and ``missing``.
    Vehicles flagged as inactive are exempt from the required field check.
    """
    reports = _decode(messages, "drop").selectExpr(
        "file_name", "message", "wire IS NULL AS malformed", *_flatten_field_exprs()
    )
    missing_fields = concat_ws(
        ",",
        *(expr(f"if({field} IS NULL, '{field}', NULL)") for field in REQUIRED_FIELDS),
    )
    is_well_formed = ~col("malformed")
    # Any JSON value can be parsed as a string, so this second parse only fails on syntax errors.
    is_object = _unwrap_envelope(_parse_with_envelope("attributes string")).isNotNull()
    reason = (
        when(is_well_formed, "missing")
        .when(col("message").rlike(r"(?U)\A\s*\z"), "empty")
        .when(is_object, "mistyped")
        .otherwise("not_object")
    )
    is_incomplete = coalesce(is_active(), lit(True)) & (missing_fields != "")
    return reports.filter(~is_well_formed | is_incomplete).select(
        "file_name",
        reason.alias("reason"),
        when(is_well_formed, missing_fields).alias("missing_fields"),
    )
