"""Data quality checks for the feed and the on-board units that produce it."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.analytics import quality
from fleetlens.sources.tables import read_reports, read_table


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often each report field is missing or blank per day."""
    return quality.field_completeness(read_reports(spark, tables_dir))


def feed_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute report ingestion latency per hour."""
    return quality.feed_latency_by_hour(read_reports(spark, tables_dir))


def lateness_allowance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count late-arriving reports and affected vehicles for several allowed-lateness thresholds."""
    return quality.lateness_allowance_audit(read_reports(spark, tables_dir))


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reports that arrived over 20 s behind the feed, with the number of streaming windows each missed."""
    return quality.late_reports(read_reports(spark, tables_dir))


def feed_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find feed outages longer than a minute across the stored history and the landing directory."""
    history_arrivals = read_reports(spark, tables_dir).select("received_at")
    landing_arrivals = read_table(spark, tables_dir, "feed_messages").select(
        "received_at"
    )
    return quality.feed_interruptions(history_arrivals.unionByName(landing_arrivals))


def vehicle_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute reporting interval statistics per vehicle and day."""
    return quality.vehicle_cadence(read_reports(spark, tables_dir))


def conflicting_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find event times for which a vehicle sent conflicting reports."""
    return quality.conflicting_reports(read_reports(spark, tables_dir))


def position_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect invalid positions and single-report position jumps."""
    return quality.position_spikes(read_reports(spark, tables_dir))


def unknown_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find reported stop and route IDs that are missing from the reference tables."""
    stops = read_table(spark, tables_dir, "stops")
    route_stops = read_table(spark, tables_dir, "route_stops")
    return quality.unknown_references(
        read_reports(spark, tables_dir), stops, route_stops
    )
