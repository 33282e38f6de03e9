"""Stop arrivals and stop-to-stop traversals derived from position reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetlens.functions.clock import MINUTE_MS
from fleetlens.operators.tracks import (
    NeighbourSpec,
    build_active_track,
    with_neighbours,
)

# After a longer reporting gap, a change of stop no longer gives a reliable arrival time.
ARRIVAL_MAX_GAP_MS = MINUTE_MS
TRAVERSAL_MAX_MS = 15 * MINUTE_MS


def stop_arrivals(
    reports: DataFrame, required: Sequence[str] = (), optional: Sequence[str] = ()
) -> DataFrame:
    """Return the active reports in which a vehicle's last stop changes.

    The result has ``id``, ``lastupdate``, ``stopid`` and the requested fields. Reports with a null
    ``required`` field are dropped before consecutive reports are compared.
    """
    neighbour_spec = NeighbourSpec(
        previous=["laststopid"], within_ms=ARRIVAL_MAX_GAP_MS
    )
    return (
        build_active_track(reports, ["laststopid", *required], optional, neighbour_spec)
        .filter("laststopid != previous_laststopid")
        .selectExpr("id", "lastupdate", "laststopid AS stopid", *required, *optional)
    )


def build_traversals(arrivals: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per pair of consecutive arrivals of a vehicle at different stops.

    The result has ``from_stopid``, ``to_stopid``, ``departed_ms`` and ``travel_ms``, plus ``extra_cols``
    from both arrivals, with the earlier value named ``previous_<column>``.
    """
    neighbour_spec = NeighbourSpec(
        previous=["stopid", "lastupdate", *extra_cols], within_ms=TRAVERSAL_MAX_MS
    )
    pairs = with_neighbours(arrivals, neighbour_spec)
    return pairs.filter("stopid != previous_stopid").select(
        col("previous_stopid").alias("from_stopid"),
        col("stopid").alias("to_stopid"),
        col("previous_lastupdate").alias("departed_ms"),
        expr("lastupdate - previous_lastupdate AS travel_ms"),
        *extra_cols,
        *(f"previous_{column}" for column in extra_cols),
    )
