"""Read and write task results as part files, and print them to the console."""

import codecs
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from fleetlens.sources import storage

FORMATS = ("text", "parquet")
ROWS_PER_FILE = 1_000_000

# Prevents concurrent streams from interleaving their console output.
_console_lock = threading.Lock()


def write_results(rows: DataFrame, path: str, fmt: str = "text") -> None:
    """Write rows as part files in a new folder. The text format is JSON Lines."""
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}, not {fmt!r}")
    if fmt == "text":
        rows = rows.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).format(fmt).save(path)


def read_results(
    spark: SparkSession, path: str, schema: str, fmt: str = "text"
) -> DataFrame:
    """Read all result files under a folder recursively."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.json(path, mode="FAILFAST") if fmt == "text" else reader.parquet(path)


def print_results(formatted_df: DataFrame, limit: int | None = None) -> None:
    """Print the non-null values of the ``line`` column in row order.

    Executors write the lines to text files, which the driver streams to the console block by block,
    so memory use is constant. With ``limit``, only the first lines are printed, followed by a
    truncation notice if there are more.
    """
    lines = formatted_df.select("line").filter("line IS NOT NULL")
    spark = formatted_df.sparkSession
    if limit is None:
        with storage.own_folder(spark, "console") as temp_dir:
            lines.write.text(f"{temp_dir}/lines", compression="none")
            with _console_lock:
                for part_file in sorted(
                    storage.glob(spark, f"{temp_dir}/lines", "part-*"), key=len
                ):
                    for text in codecs.iterdecode(
                        storage.read_blocks(spark, part_file), "utf-8", "replace"
                    ):
                        print(text, end="", flush=True)
    elif limit > 0:
        preview_lines = [row.line for row in lines.take(limit + 1)]
        if len(preview_lines) > limit:
            preview_lines[limit] = (
                f"... first {limit} lines shown; the result files hold every row"
            )
        print("".join(line + "\n" for line in preview_lines), end="", flush=True)
