"""Shared storage utilities, built on the Hadoop FileSystem API to support any URI scheme.

Existing data is never overwritten, and only folders created by this process are ever deleted.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_current_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)

# Maximum open files per task in a partitioned write. Each file buffers at most one row group.
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 8 * 2**20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_blocks(
    spark: SparkSession, path: str, block_bytes: int = 2**20
) -> Iterator[bytes]:
    """Yield a file's contents in blocks of up to ``block_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        while block := stream.readNBytes(block_bytes):
            yield block
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder with a single rename."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class FolderTracker:
    """Tracks the folders it publishes and restricts deletion to those folders."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def publish(self, path: str, write: Callable[[str], None]) -> None:
        """Create a folder with :func:`publish` and track it for later deletion."""
        publish(self._spark, path, write)
        self._made.add(path)

    def discard(self, path: str) -> None:
        """Delete ``path`` if this tracker published it; otherwise do nothing."""
        if path in self._made:
            self._made.remove(path)
            _remove(self._spark, path)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Create the folder ``path`` atomically.

    ``write`` populates a hidden sibling staging folder, which Spark readers ignore, and a single rename
    makes it visible. The file system must therefore support atomic folder renames.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is never overwritten")
    fs, target_path = _resolve_hadoop_path(spark, path)
    staging_dir = f"{fs.makeQualified(target_path).getParent().toString()}/_attempt-{uuid.uuid4().hex}"
    try:
        write(staging_dir)
        move(spark, staging_dir, path)
    except Exception:
        _remove(spark, staging_dir)
        raise


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_mode_root()


@cache
def _local_mode_root() -> str:
    """Return the fallback checkpoint folder for local mode. Models saved there outlive the application."""
    return tempfile.mkdtemp(prefix="fleetlens-")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``. What is written there outlives the application."""
    return f"{_shared_root(spark)}/fleetlens/{purpose}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty work folder that is deleted when the application exits."""
    path = work_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def own_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create an empty temporary work folder that is deleted when the ``with`` block exits."""
    path = work_folder(spark, purpose)
    make_folder(spark, path)
    try:
        yield path
    finally:
        _remove(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like :func:`own_folder`, but also use the folder for :func:`materialize` calls within the block.

    Any results to be retained must be written elsewhere before the block exits. This prevents
    long-running jobs from accumulating intermediate tables.
    """
    with own_folder(spark, purpose) as path:
        token = _current_scratch.set(path)
        try:
            yield path
        finally:
            _current_scratch.reset(token)


@contextmanager
def _override_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


@contextmanager
def without_lasting_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes instead of waiting for garbage collection.

    Intended for multi-step jobs that persist their results, where shuffle files would otherwise fill the disks.
    """
    with _override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


def write_split(rows: DataFrame, path: str, by: str, fmt: str = "parquet") -> None:
    """Write ``rows`` to a new folder, partitioned by the column ``by``.

    By default, Spark first sorts each task's rows, which takes over ten times their size on disk. Concurrent
    output writers avoid this sort; a task only sorts its remaining rows if it reaches the open file limit.
    """
    options = (
        {"parquet.block.size": _ROW_GROUP_BYTES, "compression": "zstd"}
        if fmt == "parquet"
        else {}
    )
    with _override_setting(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        rows.write.partitionBy(by).format(fmt).options(**options).save(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table on shared storage and read it back.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size
    statistics for downstream joins. The table is deleted when the enclosing
    :func:`scratch_folder` exits or, if there is none, when the application exits.
    """
    spark = rows.sparkSession
    path = f"{_current_scratch.get() or create_session_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
