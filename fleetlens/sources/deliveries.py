"""Tables updated incrementally, with one commit per delivery (a named batch of input)."""

import re
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fleetlens.functions.clock import epoch_micros
from fleetlens.sources import storage
from fleetlens.sources.tables import empty_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DeliveryTable:
    """A versioned Parquet table with one commit folder per applied delivery.

    A commit holds a full snapshot or, for a partitioned table, only the affected partitions. Readers
    use the latest version of each. The commit folder is published by an atomic rename and also marks
    the delivery as applied, so an interrupted write leaves the previous state intact. Files are
    immutable. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._split_by = split_by

    def deliveries(self) -> list[str]:
        """Return the names of the applied deliveries in commit order."""
        return [
            folder.rpartition("/")[2].partition("_")[2] for folder in self._commits()
        ]

    def partitions(self) -> set[str | None]:
        """Return the table's ``split_by`` partition values as strings."""
        return {_partition_value(folder) for folder in self._copies(None)}

    def partitions_of(self, delivery: str) -> set[str | None]:
        """Return the partition values written by an applied delivery, as strings."""
        commit_dir = self._commits()[self.deliveries().index(delivery)]
        return {
            _partition_value(folder)
            for folder in storage.glob(self._spark, commit_dir, f"{self._split_by}=*")
        }

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` (partition values as strings)."""
        if self._split_by is None:
            return self._scan(self._commits()[-1:])
        return self._scan(_latest_partition_folders(self._copies(partitions)))

    def superseded_folders(self) -> list[str]:
        """Return the partition folders replaced by a later delivery, which :meth:`read` no longer uses."""
        versions = self._copies(None)
        return sorted(set(versions) - set(_latest_partition_folders(versions)))

    def read_every_delivery(self, partitions: Collection[str | None]) -> DataFrame:
        """Read the given partitions across all commits, for tables whose deliveries append rather than overwrite."""
        return self._scan(self._copies(partitions))

    def commit(self, delivery: str, df: DataFrame) -> None:
        """Replace the table, or the partitions present in ``df``, and mark the delivery as applied."""
        validate_delivery_name(delivery)
        write = (
            df.write.parquet
            if self._split_by is None
            else partial(storage.write_split, df, by=self._split_by)
        )
        storage.publish(
            self._spark,
            f"{self._path}/commit={len(self._commits()):06d}_{delivery}",
            write,
        )

    def _commits(self) -> list[str]:
        return storage.glob(self._spark, self._path, "commit=*")

    def _copies(self, partitions: Collection[str | None] | None) -> list[str]:
        folders = storage.glob(self._spark, self._path, f"commit=*/{self._split_by}=*")
        return [
            folder
            for folder in folders
            if partitions is None or _partition_value(folder) in partitions
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*folders)
            .drop("commit")
        )


def validate_delivery_name(delivery: str) -> None:
    """Raise ``ValueError`` if the delivery name is not safe to use in a folder name."""
    if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
        raise ValueError(
            f"a delivery's name may hold letters, digits, '_', '.' and '-', unlike {delivery!r}"
        )


def _latest_partition_folders(folders: list[str]) -> list[str]:
    return list({_partition_value(folder): folder for folder in folders}.values())


def _partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


class _DayHighWaterMark(NamedTuple):
    """A date's latest receive time and row count so far. Its string form names the delivery ending at this mark."""

    date: str
    newest_us: int
    rows: int

    def __str__(self) -> str:
        return f"{self.date}.{self.newest_us}.{self.rows}"


def iter_pending_deliveries(
    reports: DataFrame, statuses: Mapping[str, bool] | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a table's pending deliveries as ``(name, DataFrame)`` pairs, one per receive date, oldest first.

    ``statuses`` maps each started delivery to whether it completed. A delivery name encodes its date's latest
    receive time and row count, so a date with new data yields an additional delivery containing only the new
    rows. Raises ``ValueError`` if a date's previously applied rows have changed. Reports are partitioned by
    date in a single pass, and the yielded DataFrames are only readable until iteration ends.
    """
    spark, statuses = reports.sparkSession, statuses or {}
    date_col = col("received_at").cast("date").cast("string")
    received_us = epoch_micros("received_at")
    matches = filter(
        None, (re.fullmatch(r"([\d-]+)\.(-?\d+)\.(\d+)", name) for name in statuses)
    )
    previous_marks = {
        _DayHighWaterMark(match[1], int(match[2]), int(match[3])) for match in matches
    }
    current_marks = {
        _DayHighWaterMark(*row)
        for row in reports.groupBy(date_col)
        .agg(F.max(received_us), count("*"))
        .collect()
    }
    pending_marks = {
        mark for mark in previous_marks | current_marks if not statuses.get(str(mark))
    }
    pending_dates = sorted(
        {mark.date for mark in pending_marks} & {mark.date for mark in current_marks}
    )
    with storage.own_folder(spark, "deliveries") as staging_dir:
        pending_df = reports.filter(date_col.isin(pending_dates)).withColumn(
            "received_date", date_col
        )
        storage.write_split(pending_df, f"{staging_dir}/days", "received_date")
        for day in pending_dates:
            day_df = spark.read.schema(reports.schema).parquet(
                f"{staging_dir}/days/received_date={day}"
            )
            last_mark = max(
                (mark for mark in previous_marks if mark.date == day), default=None
            )
            if day in statuses or (
                last_mark
                and day_df.filter(received_us <= last_mark.newest_us).count()
                != last_mark.rows
            ):
                raise ValueError(
                    f"the reports of {day} are not those applied before; deliver the new ones by name"
                )
            is_applied = lit(False)
            for mark in sorted(
                mark for mark in previous_marks | current_marks if mark.date == day
            ):
                if mark in pending_marks:
                    yield str(mark), day_df.filter(
                        (received_us <= mark.newest_us) & ~is_applied
                    )
                is_applied = received_us <= mark.newest_us
