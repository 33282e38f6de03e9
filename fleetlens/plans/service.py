"""Transit service queries: trips, headways, transfers, punctuality and delay propagation."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.analytics import punctuality, service
from fleetlens.sources.tables import read_reports, read_table


def vehicle_assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the periods during which each vehicle's line, duty and in-service status were unchanged."""
    return service.vehicle_assignment_history(read_reports(spark, tables_dir))


def final_stop_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trolleybus arrival at its final stop, with the stop name and layover."""
    return service.final_stop_arrivals(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "stops")
    )


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vehicle's trips, with their delays and whether they reached the final stop."""
    return service.vehicle_trips(read_reports(spark, tables_dir))


def terminal_delay_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the delay recovered during layovers at each terminus."""
    return service.terminal_delay_recovery(read_reports(spark, tables_dir))


def segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute typical and tail travel times between stops, by time of day."""
    return service.segment_travel_times(read_reports(spark, tables_dir))


def stop_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute dwell times at each intermediate stop, by time of day."""
    return service.stop_dwell_times(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "stops")
    )


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure headway regularity for each route and stop."""
    return service.stop_headways(read_reports(spark, tables_dir))


def skipped_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the stops that vehicles pass without reporting them."""
    return service.skipped_stops(
        read_reports(spark, tables_dir), read_table(spark, tables_dir, "route_stops")
    )


def transfer_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute transfer wait times between pairs of lines at each shared stop."""
    return service.transfer_waits(read_reports(spark, tables_dir))


def peak_vehicles_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the peak number of vehicles concurrently in service, per line and day."""
    return service.peak_vehicles_in_service(read_reports(spark, tables_dir))


def line_punctuality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate punctuality at stops by day, vehicle type and line, with subtotals."""
    return punctuality.line_punctuality_rollup(read_reports(spark, tables_dir))


def worst_delayed_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most delayed vehicles in each 3-minute sliding window."""
    return punctuality.worst_delayed_per_window(read_reports(spark, tables_dir))


def top_recovering_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three vehicles that recovered the most delay, per line and day."""
    return punctuality.top_recovering_vehicles(read_reports(spark, tables_dir))


def delay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each continuous period during which a vehicle ran late."""
    return punctuality.delay_episodes(read_reports(spark, tables_dir))


def stalled_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of at least five minutes in which a vehicle en route reached no new stop."""
    return punctuality.stalled_vehicles(read_reports(spark, tables_dir))


def knock_on_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each severe delay through the preceding late vehicles to the root of its chain."""
    return punctuality.knock_on_delay_chains(read_reports(spark, tables_dir))
