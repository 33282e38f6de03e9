"""Exact quantiles from histograms.

Spark's exact ``percentile`` buffers each group in a single task's memory. This module counts each
distinct value first, then takes a cumulative sum in sorted order, which can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetlens.functions.clock import floor_to
from fleetlens.operators.slices import SLICE_COL, running_total


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a histogram for :func:`quantile`, with ``frequency`` and ``extra_aggs`` for each group and value.

    Intended for columns of bounded cardinality, since a group's distinct values are sorted in a
    single partition. A null value has frequency 0.
    """
    return with_cumulative_counts(
        df.groupBy(*keys, value_col).agg(
            count(value_col).alias("frequency"), *extra_aggs
        ),
        keys,
        value_col,
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add running and total counts for :func:`quantile` to a histogram with one ``frequency`` per group and value."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("frequency")
    return histogram.withColumns(
        {"_up_to": total.over(running_window), "_all": total.over(group_window)}
    )


def wide_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: int = 1_000_000
) -> DataFrame:
    """Like :func:`cumulative_histogram`, for non-null integers of any range, sorted in slices of ``slice_width``."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    histogram = histogram.withColumn(SLICE_COL, floor_to(value_col, slice_width))
    totals = histogram.groupBy(*keys).agg(F.sum("frequency").alias("_all"))
    return running_total(histogram, keys, [value_col], "frequency", "_up_to").join(
        totals, list(keys)
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate that selects the value at rank ``ceil(percent / 100 * n)`` of a cumulative histogram."""
    return expr(f"min(if(_up_to * 100 >= _all * {percent}, {value_col}, NULL))")
