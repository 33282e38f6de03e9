"""Geospatial queries over areas, map grids, stops, routes and the transit network."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.analytics import geography, network, simplification
from fleetlens.sources.tables import read_reports, read_table


def area_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate reports, vehicles and delay by watched area and hour."""
    return geography.area_occupancy(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "watch_areas")
    )


def area_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per vehicle visit to a watched area."""
    return geography.area_visits(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "watch_areas")
    )


def delay_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate delays by location and time of day."""
    return geography.delay_heatmap(read_reports(spark, tables_dir))


def coverage_dead_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find grid cells where active vehicles stop reporting, with dropout frequency and duration."""
    return geography.coverage_dead_zones(read_reports(spark, tables_dir))


def fleet_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the positions of active vehicles at each whole minute, for map playback."""
    return geography.vehicle_position_snapshots(read_reports(spark, tables_dir))


def nearest_stop_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the nearest stop to each position alongside the stop reported by the vehicle."""
    return geography.nearest_stop_match(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "stops")
    )


def off_route_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reports located far from the vehicle's reported route."""
    route_stops = read_table(spark, tables_dir, "route_stops")
    stops = read_table(spark, tables_dir, "stops")
    return geography.off_route_reports(
        read_reports(spark, tables_dir), route_stops, stops
    )


def vehicle_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute in-service distance and mean speed per vehicle and day."""
    return geography.vehicle_daily_distance(read_reports(spark, tables_dir))


def simplify_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simplify each vehicle's daily track, keeping the position error within 100 m at every report time."""
    return simplification.simplify_tracks(read_reports(spark, tables_dir))


def stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the stop graph formed by vehicle movements."""
    return network.stop_network_components(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "stops")
    )


def fastest_times_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest stop to every reachable stop."""
    return network.fastest_times_from_hub(read_reports(spark, tables_dir))


def delay_hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the congested corridors for each day."""
    return network.delay_hotspot_regions(read_reports(spark, tables_dir))
