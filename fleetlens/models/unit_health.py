"""Rank on-board units for repair by their deviation from the fleet's reporting baselines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from fleetlens.analytics.quality import DROPOUT_MS, exceeds_max_speed
from fleetlens.functions.clock import DAY_MS, MINUTE_MS, epoch_millis, floor_to
from fleetlens.functions.geo import valid_position
from fleetlens.operators.filters import is_active, drop_null_rows
from fleetlens.operators.quantiles import cumulative_histogram, quantile
from fleetlens.operators.slices import with_rank
from fleetlens.operators.tracks import (
    NeighbourSpec,
    last_received_aggs,
    with_neighbours,
)
from fleetlens.sources.storage import materialize

# Delivery never takes this long, so a lag of this size indicates a clock reset.
CLOCK_RESET_THRESHOLD_MS = 30 * DAY_MS
# Units with fewer reports are still ranked, but are excluded from the baselines.
MIN_REPORTS_FOR_BASELINE = 100
REPAIR_SCORE_THRESHOLD = 5.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_SIGMAS = 1.349


class FaultMetric(NamedTuple):
    """A metric that indicates a fault, with a lower bound on its spread and one- or two-sided scoring."""

    column: str
    min_spread: float
    is_share: bool = True
    either_way: bool = False


FAULT_METRICS = {
    "gaps": FaultMetric("gap_share", 0.001),
    "clock_drift": FaultMetric("clock_lag_ms", 250.0, is_share=False, either_way=True),
    "clock_resets": FaultMetric("reset_share", 0.001),
    "repeats": FaultMetric("repeat_share", 0.002),
    "jumps": FaultMetric("jump_share", 0.001),
    "flooding": FaultMetric("reports_per_minute", 3.0, is_share=False),
}


class Baseline(NamedTuple):
    """The fleet-wide median of a metric and an outlier-robust estimate of its standard deviation."""

    median: float
    spread: float


def build_unit_profiles(reports: DataFrame) -> DataFrame:
    """Return one row per unit with its count of distinct ``reports`` and a column per fault metric.

    ``clock_lag_ms`` is the median time from a report's timestamp to its first receipt. Transmission
    latency is similar across units, so a deviation from the fleet baseline indicates clock error.
    """
    aggs = {
        "reports": count("*"),
        "messages": F.sum("messages"),
        "dropouts": count_if("dropped_out"),
        "resets": count_if(col("lag_ms").isNull()),
        "jumps": count_if("jumped"),
        "ordinary_gaps": count("ordinary_gap_ms"),
        "ordinary_ms": F.sum("ordinary_gap_ms"),
    }
    lag_histogram = cumulative_histogram(
        _extract_fault_indicators(reports),
        ["id"],
        "lag_ms",
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    totals = lag_histogram.groupBy("id").agg(
        quantile("lag_ms", 50).alias("clock_lag_ms"),
        *(F.sum(name).alias(name) for name in aggs),
    )
    return totals.selectExpr(
        "id",
        "reports",
        "dropouts / reports AS gap_share",
        "clock_lag_ms",
        "resets / reports AS reset_share",
        "1 - reports / messages AS repeat_share",
        "jumps / reports AS jump_share",
        f"{MINUTE_MS} * ordinary_gaps / ordinary_ms AS reports_per_minute",
    )


def _extract_fault_indicators(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and compute the fault indicators for each.

    ``lag_ms`` is bucketed to bound the size of its histogram, and is null after a clock reset.
    """
    deduplicated = (
        drop_null_rows(reports, "id", "lastupdate")
        .withColumn("active", is_active())
        .groupBy("id", "lastupdate")
        .agg(
            count("*").alias("messages"),
            F.min(epoch_millis("received_at") - col("lastupdate")).alias("lag"),
            *last_received_aggs("lat", "lng", "active"),
        )
    )
    min_dropout_ms, max_dropout_ms = DROPOUT_MS
    gap = col("lastupdate") - col("previous_lastupdate")
    lag = col("lag")
    rounded_lag = when(F.abs(lag) < MINUTE_MS, floor_to(lag, 50)).otherwise(
        floor_to(lag, MINUTE_MS)
    )
    is_jump = ~valid_position() | (
        valid_position("previous_lat", "previous_lng") & exceeds_max_speed("previous")
    )
    neighbour_spec = NeighbourSpec(
        previous=["lastupdate", "lat", "lng", "active"], within_ms=max_dropout_ms
    )
    return with_neighbours(deduplicated, neighbour_spec).select(
        "id",
        "messages",
        when(F.abs(lag) < CLOCK_RESET_THRESHOLD_MS, rounded_lag).alias("lag_ms"),
        when(gap <= min_dropout_ms, gap).alias("ordinary_gap_ms"),
        ((gap > min_dropout_ms) & col("previous_active")).alias("dropped_out"),
        is_jump.alias("jumped"),
    )


def compute_baselines(profiles: DataFrame) -> dict[str, Baseline]:
    """Compute each metric's baseline from the quartiles of units with enough reports, falling back to all units."""
    has_enough_reports = col("reports") >= MIN_REPORTS_FOR_BASELINE

    def approx_quartiles(column: str) -> Column:
        candidates = (when(has_enough_reports, col(column)), col(column))
        return coalesce(
            *(percentile_approx(values, [0.25, 0.5, 0.75]) for values in candidates)
        )

    quartiles = profiles.agg(
        *(
            approx_quartiles(metric.column).alias(name)
            for name, metric in FAULT_METRICS.items()
        )
    ).first()
    baselines = {}
    for name, metric in FAULT_METRICS.items():
        q1, median, q3 = quartiles[name] or (0, 0, 0)
        baselines[name] = Baseline(
            median, max((q3 - q1) / _IQR_SIGMAS, metric.min_spread)
        )
    return baselines


def _severity_score(metric: FaultMetric, baseline: Baseline) -> Column:
    """Return the z-score in the fault direction, adjusted for small samples; 0 if negative or null."""
    deviation = col(metric.column) - baseline.median
    per_report_variance = (
        (col(metric.column) + baseline.median) / 2 if metric.is_share else deviation**2
    )
    stddev = sqrt(baseline.spread**2 + per_report_variance / col("reports"))
    return greatest(
        (F.abs(deviation) if metric.either_way else deviation) / stddev, lit(0.0)
    )


def rank_units(profiles: DataFrame, baselines: dict[str, Baseline]) -> DataFrame:
    """Rank unit profiles worst first, adding ``rank``, an overall ``score``, ``needs_repair`` and ``main_fault``."""
    severities = {
        name: _severity_score(metric, baselines[name])
        for name, metric in FAULT_METRICS.items()
    }
    main_fault = greatest(
        *(
            struct(col(name).alias("severity"), lit(name).alias("name"))
            for name in FAULT_METRICS
        )
    )
    scored = profiles.withColumns(severities).select(
        *profiles.columns,
        sqrt(sum(col(name) ** 2 for name in FAULT_METRICS)).alias("score"),
        when(main_fault["severity"] > 0, main_fault["name"]).alias("main_fault"),
    )
    needs_repair = (col("score") >= REPAIR_SCORE_THRESHOLD).alias("needs_repair")
    return with_rank(scored, (), [desc("score"), "id"]).select(
        "rank", "id", "score", needs_repair, "main_fault", *profiles.columns[1:]
    )


def rank_units_against_fleet(reports: DataFrame) -> DataFrame:
    """Rank every unit against baselines computed from the same fleet."""
    profiles = materialize(build_unit_profiles(reports))
    return rank_units(profiles, compute_baselines(profiles))
