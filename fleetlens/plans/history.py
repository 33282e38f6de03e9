"""Queries that apply the operators used by the five tasks to the active reports in the stored history."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import rendering
from fleetlens.operators import cadence, delays, filters, timeline
from fleetlens.plans.settings import CITY_CENTRE
from fleetlens.schema import REPORT_FIELDS
from fleetlens.sources.tables import read_reports


def active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reports from vehicles in service."""
    return filters.active_vehicles(read_reports(spark, tables_dir))


def vehicles_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reports within the city centre bounding box."""
    return filters.vehicles_in_box(
        active_vehicles(spark, tables_dir), *CITY_CENTRE
    ).select(*REPORT_FIELDS)


def at_final_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reports from trolleybuses at their final stop."""
    return filters.filter_at_final_stop(active_vehicles(spark, tables_dir)).select(
        *REPORT_FIELDS
    )


def delayed_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reports from delayed vehicles."""
    return filters.delayed_vehicles(active_vehicles(spark, tables_dir)).select(
        *REPORT_FIELDS
    )


def delay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the delay change between each vehicle's consecutive reports."""
    return delays.delay_changes(active_vehicles(spark, tables_dir))


def delay_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the delay changes where the delay decreased."""
    return delays.delay_improvements(delay_changes(spark, tables_dir))


def rank_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank delay improvements within each 10 s window, largest first."""
    return delays.rank_improvements(delay_improvements(spark, tables_dir))


def settled_delay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return delay changes followed by at least two more reports from the same vehicle."""
    return delays.settled_delay_changes(
        active_vehicles(spark, tables_dir), order=timeline.ARRIVAL_ORDER
    )


def settled_delay_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return delay improvements followed by at least two more reports from the same vehicle."""
    return delays.delay_improvements(settled_delay_changes(spark, tables_dir))


def latest_delay_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return vehicles whose delay decreased in their latest report, largest improvement first."""
    return delays.latest_delay_improvement(active_vehicles(spark, tables_dir))


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each timestamped report to a 10 s tumbling window."""
    timestamped_reports = filters.drop_null_rows(
        active_vehicles(spark, tables_dir), "lastupdate"
    )
    return delays.tumbling_windows(
        timestamped_reports.select("id", "lastupdate", "delay")
    )


def delay_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the minimum and maximum delay over a 3-minute window sliding every 10 s."""
    return delays.format_window_bounds(
        delays.delay_extremes(active_vehicles(spark, tables_dir))
    )


def report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the time between each vehicle's consecutive reports."""
    return cadence.report_gaps(active_vehicles(spark, tables_dir))


def full_history_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the start and end time of each vehicle's complete rolling windows of ten reports."""
    histories = cadence.collect_full_histories(active_vehicles(spark, tables_dir))
    return histories.selectExpr(
        "id", "history[0] AS span_start", "element_at(history, -1) AS lastupdate"
    )


def report_gap_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each vehicle's minimum and maximum gap over a rolling window of ten reports."""
    return cadence.report_gap_extremes(active_vehicles(spark, tables_dir))


def report_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each report with the elapsed time and delay change since the previous one."""
    return cadence.report_deltas(active_vehicles(spark, tables_dir))


def vehicle_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten latest reports for each vehicle."""
    latest_reports = timeline.vehicle_timeline(active_vehicles(spark, tables_dir))
    return latest_reports.select(
        "id",
        "recency",
        "seq",
        "lastupdate",
        "lat",
        "lng",
        "lineid",
        "laststopid",
        "delay",
    )


def render_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each city centre report as a console line."""
    return rendering.render_positions(vehicles_in_box(spark, tables_dir)).select("line")


def render_final_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each report from a trolleybus at its final stop as a console line."""
    return rendering.render_final_stops(at_final_stop(spark, tables_dir)).select("line")


def render_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each delay improvement as a console line."""
    return rendering.render_improvements(delay_improvements(spark, tables_dir)).select(
        "line"
    )


def render_delay_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each sliding window's minimum and maximum delay as a console line."""
    return rendering.render_delay_extremes(delay_extremes(spark, tables_dir)).select(
        "line"
    )


def render_gap_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each ten-report window's minimum and maximum gap as a console line."""
    return rendering.render_gap_extremes(report_gap_extremes(spark, tables_dir)).select(
        "line"
    )
