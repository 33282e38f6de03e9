"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder under a common root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from fleetlens.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the unfiltered position report history."""
    return read_table(spark, tables_dir, "position_reports")


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader that processes at most ``max_files`` per micro-batch, oldest first."""
    return (
        spark.readStream
        if max_files is None
        else spark.readStream.option("maxFilesPerTrigger", max_files)
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = (
        file_stream_reader(spark, max_files)
        .schema(TABLE_SCHEMAS[name])
        .option("recursiveFileLookup", True)
    )
    # The file source requires a folder or a glob pattern. A glob also matches single-file tables.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
