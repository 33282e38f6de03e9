"""Spatial joins implemented as equi-joins on grid cells, so each position is compared only with nearby shapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, lit, when

from fleetlens.functions.geo import EARTH_RADIUS_M, great_circle_m, valid_position
from fleetlens.operators.joins import lookup_join

AREA_BOUNDS = ("lat_min", "lat_max", "lng_min", "lng_max")

# Cell sizes in degrees, finest first. Each area is indexed on the finest grid where it is at most 16 cells wide.
_CELL_DEGREES = (1 / 256, 1 / 16, 1.0, 32.0)
_CELLS_PER_SIDE = 16


def inside_area(lat: str = "lat", lng: str = "lng") -> Column:
    """Return a predicate that is true when the position is within the row's bounding box, edges included."""
    return expr(
        f"{lat} >= lat_min AND {lat} <= lat_max AND {lng} >= lng_min AND {lng} <= lng_max"
    )


def _clamp_degrees(degrees: str) -> str:
    """Return SQL that clamps out-of-range coordinates to the outermost cells. The exact bounds check still applies."""
    return f"least(greatest({degrees}, -256), 256)"


def _cell_index(degrees: str) -> str:
    return f"floor({_clamp_degrees(degrees)} / _cell_degrees)"


def join_areas(
    positions: DataFrame, areas: DataFrame, keep: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Join each position (``lat``, ``lng``) to the areas containing it, adding their bounds and ``keep`` columns.

    Each area is indexed by the cells it overlaps, at a grid resolution suited to its size, so a city
    block and the whole world both need at most a few hundred entries. Each position looks up one cell
    per resolution in use. Areas with null or inverted bounds never match.
    """
    extent = expr(
        f"greatest({_clamp_degrees('lat_max')} - {_clamp_degrees('lat_min')}, {_clamp_degrees('lng_max')} - {_clamp_degrees('lng_min')})"
    )
    cell_size = coalesce(
        *(when(extent <= size * _CELLS_PER_SIDE, size) for size in _CELL_DEGREES)
    )
    index = (
        areas.filter("lat_min <= lat_max AND lng_min <= lng_max")
        .select(*keep, *AREA_BOUNDS, cell_size.alias("_cell_degrees"))
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index('lat_min')}, {_cell_index('lat_max')})) AS _row",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index('lng_min')}, {_cell_index('lng_max')})) AS _column",
        )
    )
    counts = dict(index.groupBy("_cell_degrees").count().collect())
    used_cell_sizes = lit(sorted(counts) or [_CELL_DEGREES[0]])
    lookups = positions.withColumn(
        "_cell_degrees", explode(used_cell_sizes)
    ).selectExpr(
        "*", f"{_cell_index('lat')} AS _row", f"{_cell_index('lng')} AS _column"
    )
    join_keys = ["_cell_degrees", "_row", "_column"]
    return (
        lookup_join(lookups, index, join_keys, "inner", sum(counts.values()))
        .filter(inside_area())
        .drop(*join_keys)
    )


def _cartesian_m(lat: str, lng: str) -> dict[str, str]:
    """Return SQL for Earth-centred coordinates. A 3D grid needs no special case at the poles or the antimeridian."""
    return {
        "_x": f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lng}))",
        "_y": f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lng}))",
        "_z": f"{EARTH_RADIUS_M} * sin(radians({lat}))",
    }


def join_nearby(
    positions: DataFrame, places: DataFrame, radius_m: float, how: str = "inner"
) -> DataFrame:
    """Join positions (``lat``, ``lng``) to candidate places (``place_lat``, ``place_lng``), one row per pair.

    The candidates include every place within ``radius_m`` and none beyond five times that distance.
    The caller is responsible for the exact distance check.
    """
    edge_m = 2.0 * radius_m
    for axis, coord in _cartesian_m("place_lat", "place_lng").items():
        cell_range = f"sequence(floor(({coord} - {radius_m}) / {edge_m}), floor(({coord} + {radius_m}) / {edge_m}))"
        places = places.selectExpr("*", f"explode({cell_range}) AS {axis}")
    cell_cols = {
        axis: expr(f"floor({coord} / {edge_m})")
        for axis, coord in _cartesian_m("lat", "lng").items()
    }
    return lookup_join(
        positions.withColumns(cell_cols), places, list(cell_cols), how
    ).drop(*cell_cols)


def route_segments(route_stops: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the line segments between each route's consecutive stops, skipping stops without a valid position.

    The output has ``routeid``, ``stop_seq`` (of the segment's first stop), the ``from_`` and ``to_``
    stop and coordinates, ``length_m``, and ``start_m``, the segment's offset along the route.
    """
    route_window = Window.partitionBy("routeid").orderBy("stop_seq")
    endpoint_cols = ("stopid", "lat", "lng")
    return (
        route_stops.join(stops.filter(valid_position()), "stopid")
        .select(
            "routeid",
            "stop_seq",
            *(col(column).alias(f"from_{column}") for column in endpoint_cols),
            *(
                lead(column).over(route_window).alias(f"to_{column}")
                for column in endpoint_cols
            ),
        )
        .filter("to_stopid IS NOT NULL")
        .withColumn(
            "length_m", great_circle_m("from_lat", "from_lng", "to_lat", "to_lng")
        )
        .withColumn("start_m", F.sum("length_m").over(route_window) - col("length_m"))
    )
