"""Warehouse tables that are updated incrementally from report deliveries.

Deliveries can be applied in any order. Applying a delivery is idempotent, even after a partial failure.
"""

from collections import Counter
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    expr,
    lead,
    lit,
    pmod,
    xxhash64,
)

from fleetlens.functions.clock import MINUTE_MS, floor_to, utc_date
from fleetlens.operators.filters import active_vehicles, drop_null_rows
from fleetlens.operators.joins import BROADCAST_ROWS, lookup_join
from fleetlens.operators.slices import (
    SLICE_COL,
    detect_skewed_groups,
    repartition_by_row_count,
    shuffle_partitions,
)
from fleetlens.operators.timeline import event_hour, newest_reports
from fleetlens.schema import REPORT_FIELDS, STORED_REPORT_SCHEMA, TABLE_SCHEMAS
from fleetlens.session import run_concurrently
from fleetlens.sources import storage
from fleetlens.sources.deliveries import DeliveryTable, validate_delivery_name

# A vehicle's reports are merged and stored together in time slices of this length to improve compression.
_RUN_MS = 10 * MINUTE_MS


def _get_delivery_status(*deliveries_by_step: list[str]) -> dict[str, bool]:
    """Map each delivery processed by any step to whether all steps have processed it."""
    return {
        name: step_count == len(deliveries_by_step)
        for name, step_count in Counter(chain(*deliveries_by_step)).items()
    }


class VehicleState:
    """The latest report for each vehicle, active or not. A late-arriving older report never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DeliveryTable(spark, path, TABLE_SCHEMAS["position_reports"])

    def apply(self, delivery: str, reports: DataFrame) -> None:
        """Upsert the latest report for each vehicle."""
        if delivery not in self._table.deliveries():
            candidates = self._table.read().unionByName(
                drop_null_rows(reports, "id", "lastupdate")
            )
            # Ranking sorts full rows, so filter to each vehicle's latest timestamp first.
            latest_timestamps = candidates.groupBy("id").agg(
                F.max("lastupdate").alias("lastupdate")
            )
            latest_candidates = lookup_join(
                candidates, latest_timestamps, ["id", "lastupdate"], "left_semi"
            )
            self._table.commit(
                delivery, newest_reports(latest_candidates, 1).drop("recency")
            )

    def deliveries(self) -> dict[str, bool]:
        """Map each started delivery to whether it completed."""
        return _get_delivery_status(self._table.deliveries())

    def read(self) -> DataFrame:
        """Return the current state."""
        return self._table.read()


class ReportHistory:
    """The last received version and message count per vehicle and timestamp, partitioned by event date.

    Deliveries must not share a ``received_at`` value, or the message would be double-counted.
    """

    _SCHEMA = (
        f"{STORED_REPORT_SCHEMA}, first_received_at timestamp_ntz, last_received_at timestamp_ntz, "
        "messages bigint, event_date date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = DeliveryTable(
            spark, f"{path}/history", self._SCHEMA, split_by="event_date"
        )
        self._quarantine = f"{path}/quarantine"

    def apply(self, delivery: str, reports: DataFrame) -> None:
        """Merge a delivery into the affected partitions and quarantine rows with a null ``id`` or ``lastupdate``."""
        validate_delivery_name(delivery)
        run_concurrently(
            self._spark,
            lambda: self._merge(delivery, reports),
            lambda: self._set_aside(delivery, reports),
        )

    def deliveries(self) -> dict[str, bool]:
        """Map each started delivery to whether it completed."""
        quarantine_folders = storage.glob(self._spark, self._quarantine, "delivery-*")
        return _get_delivery_status(
            self._table.deliveries(),
            [folder.rpartition("/delivery-")[2] for folder in quarantine_folders],
        )

    def read(self) -> DataFrame:
        """Return the current history."""
        return self._table.read().select(
            *REPORT_FIELDS,
            "event_date",
            "first_received_at",
            "last_received_at",
            "messages",
        )

    def read_quarantine(self) -> DataFrame:
        """Return rows from all deliveries that were quarantined for a null ``id`` or ``lastupdate``."""
        reader = self._spark.read.schema(TABLE_SCHEMAS["position_reports"])
        return reader.option("recursiveFileLookup", True).parquet(self._quarantine)

    def superseded_folders(self) -> list[str]:
        """List old versions of rewritten partitions. They are safe to delete once no running query reads them."""
        return self._table.superseded_folders()

    def _set_aside(self, delivery: str, reports: DataFrame) -> None:
        folder = f"{self._quarantine}/delivery-{delivery}"
        if not storage.exists(self._spark, folder):
            storage.publish(
                self._spark,
                folder,
                reports.filter("id IS NULL OR lastupdate IS NULL").write.parquet,
            )

    def _merge(self, delivery: str, reports: DataFrame) -> None:
        if delivery in self._table.deliveries():
            return
        messages = drop_null_rows(reports, "id", "lastupdate").select(
            *REPORT_FIELDS,
            utc_date("lastupdate").alias("event_date"),
            col("received_at").alias("first_received_at"),
            col("received_at").alias("last_received_at"),
            lit(1).cast("bigint").alias("messages"),
        )
        with storage.scratch_folder(self._spark, "merge"):
            self._table.commit(
                delivery,
                self._revised_dates(messages.withColumn("hour", event_hour())).drop(
                    "hour"
                ),
            )

    def _revised_dates(self, messages: DataFrame) -> DataFrame:
        """Return all rows of the affected partitions after merging ``messages``. Unaffected rows are not shuffled."""
        hourly_counts = storage.materialize(
            messages.groupBy("event_date", "id", "hour").count()
        )
        daily_counts = hourly_counts.groupBy(col("event_date").cast("string")).agg(
            F.count("*"), F.sum("count")
        )
        date_stats, is_skewed = run_concurrently(
            self._spark,
            daily_counts.collect,
            lambda: detect_skewed_groups(
                hourly_counts, "id", "hour", weight=col("count")
            ),
        )
        counts_by_date = {date: count for date, _, count in date_stats}
        existing_dates = self._table.partitions() & counts_by_date.keys()
        late_count = sum(counts_by_date[date] for date in existing_dates)
        # Match existing rows on exact timestamps if the join keys can be broadcast, otherwise on vehicle and hour.
        if late_count <= BROADCAST_ROWS:
            merge_keys, key_count = (
                messages.filter(_event_date_in(existing_dates)).select(
                    "id", "lastupdate"
                ),
                late_count,
            )
        else:
            merge_keys, key_count = hourly_counts.select("id", "hour"), sum(
                vehicle_hours for _, vehicle_hours, _ in date_stats
            )
        if is_skewed is not None:
            salt = pmod(xxhash64("last_received_at"), lit(shuffle_partitions(messages)))
            pre_aggregated = _merge_versions(
                messages.filter(is_skewed).distinct(), salt
            )
            messages = messages.filter(~is_skewed).unionByName(pre_aggregated)
        existing_rows = self._table.read(existing_dates).withColumn(
            "hour", event_hour()
        )
        affected_rows, unaffected_rows = (
            lookup_join(existing_rows, merge_keys, merge_keys.columns, how, key_count)
            for how in ("left_semi", "left_anti")
        )
        versions = affected_rows.unionByName(messages).withColumn(
            SLICE_COL, floor_to("lastupdate", _RUN_MS)
        )
        merged = _merge_versions(
            repartition_by_row_count(
                versions, sum(counts_by_date.values()) + late_count, "id", SLICE_COL
            ),
            col(SLICE_COL),
        )
        return merged.drop(SLICE_COL).unionByName(unaffected_rows)


def _event_date_in(dates: set[str | None]) -> Column:
    """Build a null-safe predicate that checks whether ``event_date``, cast to string, is in ``dates``."""
    return coalesce(col("event_date").cast("string"), lit("")).isin(
        [date or "" for date in dates]
    )


def _merge_versions(versions: DataFrame, *salt: Column) -> DataFrame:
    """Deduplicate by vehicle, timestamp and ``salt``. Rows received at the same time count as one message."""
    receipt_window = Window.partitionBy("id", "lastupdate", *salt).orderBy(
        "last_received_at"
    )
    cumulative_window = receipt_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_cols = {
        "first_received_at": F.min("first_received_at").over(cumulative_window),
        "messages": dense_rank().over(receipt_window)
        + F.sum(col("messages") - 1).over(cumulative_window),
        "is_last": lead("lastupdate").over(receipt_window).isNull(),
    }
    return versions.withColumns(merged_cols).filter("is_last").drop("is_last")


class LineDaySummary:
    """Delay metrics per event date and line, recomputed when late reports arrive for a past date.

    Distinct vehicle counts are not additive across deliveries, so each delivery also stores per-vehicle
    partial aggregates. Dates are recomputed from those aggregates, never from the raw reports.
    """

    _TOTALS = (
        "reports bigint, delayed_reports bigint, late_reports bigint, min_delay double, max_delay double, "
        "total_delay double, event_date date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        vehicle_schema, line_schema = (
            f"lineid bigint, {field_ddl}, {self._TOTALS}"
            for field_ddl in ("id string", "vehicles bigint")
        )
        self._vehicles = DeliveryTable(
            spark, f"{path}/vehicles", vehicle_schema, split_by="event_date"
        )
        self._lines = DeliveryTable(
            spark, f"{path}/lines", line_schema, split_by="event_date"
        )

    def apply(self, delivery: str, reports: DataFrame) -> None:
        """Recompute the date partitions affected by a delivery's active reports."""
        if delivery not in self._vehicles.deliveries():
            self._vehicles.commit(delivery, self._per_vehicle(reports))
        if delivery not in self._lines.deliveries():
            vehicle_totals = self._vehicles.read_every_delivery(
                self._vehicles.partitions_of(delivery)
            )
            self._lines.commit(delivery, self._per_line(vehicle_totals))

    def deliveries(self) -> dict[str, bool]:
        """Map each started delivery to whether it completed."""
        return _get_delivery_status(
            self._vehicles.deliveries(), self._lines.deliveries()
        )

    def read(self) -> DataFrame:
        """Return the current summary. ``late_reports`` counts reports received after their event date."""
        return self._lines.read().selectExpr(
            "event_date",
            "lineid",
            "reports",
            "delayed_reports",
            "vehicles",
            "min_delay",
            "max_delay",
            "total_delay / reports AS mean_delay",
            "late_reports",
        )

    @staticmethod
    def _per_vehicle(reports: DataFrame) -> DataFrame:
        return (
            active_vehicles(reports, "lastupdate", "delay")
            .withColumn("event_date", utc_date("lastupdate"))
            .groupBy("event_date", "lineid", "id")
            .agg(
                F.count("*").alias("reports"),
                expr("count_if(delay > 0) AS delayed_reports"),
                expr("count_if(date(received_at) > event_date) AS late_reports"),
                F.min("delay").alias("min_delay"),
                F.max("delay").alias("max_delay"),
                F.sum("delay").alias("total_delay"),
            )
        )

    @staticmethod
    def _per_line(vehicle_totals: DataFrame) -> DataFrame:
        return vehicle_totals.groupBy("event_date", "lineid").agg(
            count_distinct("id").alias("vehicles"),
            F.min("min_delay").alias("min_delay"),
            F.max("max_delay").alias("max_delay"),
            *(
                F.sum(column).alias(column)
                for column in (
                    "reports",
                    "delayed_reports",
                    "late_reports",
                    "total_delay",
                )
            ),
        )
