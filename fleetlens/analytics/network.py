"""Graph analytics on the observed transit network: connectivity, travel times and congestion hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from fleetlens.analytics.geography import TRACKING_GAP_MS, grid_cell
from fleetlens.analytics.punctuality import SEVERE_DELAY_MINUTES
from fleetlens.functions.clock import utc_date
from fleetlens.functions.geo import z_order_index, valid_position
from fleetlens.operators.arrivals import stop_arrivals, build_traversals
from fleetlens.operators.filters import active_vehicles
from fleetlens.operators.graphs import connected_components, shortest_paths
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.quantiles import cumulative_histogram, quantile
from fleetlens.operators.tracks import NeighbourSpec, build_active_track
from fleetlens.sources.storage import materialize

_TILES_PER_DEGREE = 100


def _with_source_tile(
    edges: DataFrame, positions: DataFrame, stop_col: str
) -> DataFrame:
    """Prepend the source stop's Z-order ``tile`` to each edge, so the graph is partitioned by spatial locality."""
    tile = z_order_index(
        col("lat") * _TILES_PER_DEGREE, col("lng") * _TILES_PER_DEGREE
    ).alias("tile")
    centroids = (
        positions.filter(valid_position())
        .groupBy(stop_col)
        .agg(*(avg(axis).alias(axis) for axis in ("lat", "lng")))
    )
    tiles = materialize(centroids.select(col(stop_col).alias("source"), tile))
    return lookup_join(edges, tiles, ["source"], "left").select("tile", *edges.columns)


def stop_network_components(
    reports: DataFrame, stops: DataFrame, max_gap_ms: int = TRACKING_GAP_MS
) -> DataFrame:
    """Assign each observed stop in ``stops`` to a connected component, to find disconnected parts of the network.

    Two stops share an edge if any vehicle reported them consecutively within ``max_gap_ms``. ``component``
    is the smallest stop id in the component, and ``neighbours`` is the stop's degree, excluding self-loops.
    """
    known_stop_reports = reports.join(
        stops.selectExpr("stopid AS laststopid"), "laststopid", "left_semi"
    )
    # A report with no previous stop produces a self-loop, which keeps isolated stops in the output.
    edges = materialize(
        build_active_track(
            known_stop_reports,
            ["laststopid"],
            neighbours=NeighbourSpec(previous=["laststopid"], within_ms=max_gap_ms),
        )
        .selectExpr(
            "least(laststopid, previous_laststopid) AS source",
            "greatest(laststopid, previous_laststopid) AS target",
        )
        .distinct()
    )
    degrees = (
        edges.selectExpr(
            "explode(array(source, target)) AS node", "source != target AS leads_away"
        )
        .groupBy("node")
        .agg(count_if("leads_away").alias("neighbours"))
    )
    components = materialize(
        connected_components(_with_source_tile(edges, stops, "stopid"))
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("component_size")
    )
    return (
        components.join(component_sizes, "component")
        .join(degrees, "node")
        .selectExpr("node AS stopid", "component", "component_size", "neighbours")
    )


def fastest_times_from_hub(reports: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the hub to every reachable stop, as a measure of accessibility.

    The hub is the stop with the most arrivals. Edges are weighted by median observed travel time, with no
    cost for waiting or transfers. ``hops`` is the minimum edge count among the fastest paths.
    """
    arrivals = materialize(stop_arrivals(reports))
    hub = (
        arrivals.groupBy(col("stopid").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    traversals = build_traversals(arrivals).selectExpr(
        "from_stopid AS source", "to_stopid AS target", "travel_ms"
    )
    edges = (
        cumulative_histogram(traversals, ["source", "target"], "travel_ms")
        .groupBy("source", "target")
        .agg(quantile("travel_ms", 50).alias("cost"))
    )
    paths = shortest_paths(_with_source_tile(edges, reports, "laststopid"), hub)
    return paths.selectExpr("node AS stopid", "cost AS travel_ms", "hops")


def delay_hotspot_regions(
    reports: DataFrame,
    cells_per_degree: int = 500,
    min_reports: int = 3,
    threshold: float = SEVERE_DELAY_MINUTES,
) -> DataFrame:
    """Find congested regions per date, to identify candidates for transit priority measures.

    A grid cell is a hotspot if it has at least ``min_reports`` reports and at least half of them have a delay
    above ``threshold`` minutes. Adjacent hotspot cells (8-connectivity) form a region, identified by its
    southernmost, then westernmost cell.
    """
    cell_keys = ["event_date", "cell_y", "cell_x"]
    # Materialize because the generated node ids are non-deterministic.
    hotspot_cells = materialize(
        active_vehicles(reports, "lastupdate", "delay")
        .filter(valid_position())
        .groupBy(
            utc_date("lastupdate").alias("event_date"), *grid_cell(cells_per_degree)
        )
        .agg(
            count("*").alias("reports"),
            count_if(col("delay") > threshold).alias("late"),
            F.sum("delay").alias("total_delay"),
        )
        .filter(f"reports >= {min_reports} AND 2 * late >= reports")
        .withColumn("node", monotonically_increasing_id())
    )
    # Offsets for the cell itself and four of its eight neighbours; symmetry covers the other four.
    offsets_sql = "stack(5, 0, 0, 0, 1, 1, -1, 1, 0, 1, 1) AS (north, east)"
    edges = (
        hotspot_cells.selectExpr("*", offsets_sql)
        .selectExpr(
            "node AS source",
            "event_date",
            "cell_y + north AS cell_y",
            "cell_x + east AS cell_x",
        )
        .join(hotspot_cells.selectExpr("node AS target", *cell_keys), cell_keys)
        .select(
            "event_date",
            z_order_index(col("cell_y"), col("cell_x")).alias("tile"),
            "source",
            "target",
        )
    )
    return (
        hotspot_cells.join(connected_components(edges), "node")
        .groupBy("event_date", "component")
        .agg(
            F.min(struct("cell_y", "cell_x")).alias("corner"),
            count("*").alias("cells"),
            F.sum("reports").alias("reports"),
            expr("sum(total_delay) / sum(reports) AS mean_delay"),
        )
        .select("event_date", "corner.*", "cells", "reports", "mean_delay")
    )
