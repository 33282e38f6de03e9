"""Row filters for position reports. All support batch and streaming DataFrames and require no shuffle."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

TROLLEYBUS = 2

# All case variants of "true". An IN list can be pushed down to the file scan, but lower(isinactive) cannot.
_INACTIVE_VALUES = tuple("".join(letters) for letters in product(*zip("true", "TRUE")))


class Box(NamedTuple):
    """A bounding box in degrees. It does not wrap at the antimeridian; inverted bounds match nothing."""

    lat_min: float
    lat_max: float
    lng_min: float
    lng_max: float


def is_active() -> Column:
    """Return false if ``isinactive`` is ``true`` (case-insensitive), null if it is null, and true otherwise."""
    return expr(f"isinactive NOT IN {_INACTIVE_VALUES}")


def all_not_null(*fields: str) -> Column:
    """Return a condition that all ``fields`` are non-null, in a form that supports predicate pushdown."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in fields) or "true")


def drop_null_rows(df: DataFrame, *fields: str) -> DataFrame:
    """Drop rows with a null in any of ``fields``."""
    return df.filter(all_not_null(*fields))


def active_vehicles(reports: DataFrame, *required: str) -> DataFrame:
    """Keep reports from in-service vehicles where all ``required`` fields are non-null."""
    return reports.filter(all_not_null(*required) & is_active())


def vehicles_in_box(
    reports: DataFrame, lat_min: float, lat_max: float, lng_min: float, lng_max: float
) -> DataFrame:
    """Keep reports within the bounding box (bounds inclusive)."""
    return reports.filter(
        col("lat").between(lat_min, lat_max) & col("lng").between(lng_min, lng_max)
    )


def filter_at_final_stop(reports: DataFrame, vtype: int = TROLLEYBUS) -> DataFrame:
    """Keep reports of the given vehicle type whose last stop equals the final stop."""
    return reports.filter(
        (col("vtype") == vtype) & (col("laststopid") == col("finalstopid"))
    )


def delayed_vehicles(reports: DataFrame, threshold: float = 0) -> DataFrame:
    """Keep reports whose delay is strictly greater than ``threshold`` minutes."""
    return reports.filter(col("delay") > threshold)
