"""Approximate aggregations using compact sketches that can be persisted and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from fleetlens.functions.clock import HOUR_MS, epoch_millis, floor_to, utc_date
from fleetlens.operators.filters import active_vehicles, drop_null_rows

# KLL sketches of this size retain about 6,000 values and have a rank error below 0.2%.
QUANTILE_SKETCH_SIZE = 2048
# HyperLogLog sketches with 2^14 registers use at most 16 kB and have a standard error of 0.8%.
DISTINCT_SKETCH_LOG_SIZE = 14
# Frequent-items sketches with this many counters have a count error below 0.2% of the total row count.
FREQUENT_ITEM_COUNTERS = 2048


def daily_delay_sketches(reports: DataFrame) -> DataFrame:
    """Build a quantile ``sketch`` of delays and a ``reports`` count per line and date."""
    return (
        active_vehicles(reports, "lastupdate", "lineid", "delay")
        .groupBy("lineid", utc_date("lastupdate").alias("event_date"))
        .agg(
            count("*").alias("reports"),
            kll_sketch_agg_double("delay", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def delay_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delay per line and date. Rows with a null date roll up all dates."""
    merged_sketches = daily_sketches.groupBy("lineid").agg(
        F.sum("reports").alias("reports"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return daily_sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        "lineid",
        "event_date",
        "reports",
        *(
            kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p}")
            for p in (50, 90, 99)
        ),
    )


def daily_stop_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct vehicles and a ``reports`` count per stop and date."""
    # Hash ids first because the sketch ignores empty strings, which are valid ids.
    vehicle_sketch = hll_sketch_agg(xxhash64("id"), DISTINCT_SKETCH_LOG_SIZE)
    return (
        active_vehicles(reports, "id", "lastupdate", "laststopid")
        .groupBy(
            col("laststopid").alias("stopid"),
            utc_date("lastupdate").alias("event_date"),
        )
        .agg(count("*").alias("reports"), vehicle_sketch.alias("sketch"))
    )


def vehicles_per_stop(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct vehicle count per stop and date. Rows with a null date roll up all dates."""
    merged_sketches = daily_sketches.groupBy("stopid").agg(
        F.sum("reports").alias("reports"), hll_union_agg("sketch").alias("sketch")
    )
    return daily_sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        "stopid",
        "event_date",
        "reports",
        hll_sketch_estimate("sketch").alias("vehicles"),
    )


def flooding_vehicles(reports: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Find vehicles that sent at least ``min_share`` of an hour's reports, possibly including some just below it.

    Each task emits one fixed-size sketch per hour, regardless of fleet size. Counts are never
    underestimated, so there are no false negatives.
    """
    if min_share < 0.01:
        raise ValueError("the sketch is too coarse for shares under 1%")
    top_k_expr = f"approx_top_k(id, {int(2 / min_share)}, {FREQUENT_ITEM_COUNTERS})"
    return (
        drop_null_rows(reports, "id")
        .groupBy(floor_to(epoch_millis("received_at"), HOUR_MS).alias("hour_start"))
        .agg(count("*").alias("hour_reports"), expr(top_k_expr).alias("heaviest"))
        .selectExpr("hour_start", "hour_reports", "inline(heaviest) AS (id, reports)")
        .filter(col("reports") / col("hour_reports") >= min_share)
        .select("hour_start", "id", "hour_reports", "reports")
    )
