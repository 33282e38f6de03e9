"""Punctuality analytics: on-time performance, delay episodes, recovery and delay propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    last,
    struct,
    when,
)

from fleetlens.functions.clock import (
    MINUTE_MS,
    floor_to,
    sliding_window_starts,
    utc_date,
)
from fleetlens.operators import delays, runs
from fleetlens.operators.arrivals import stop_arrivals
from fleetlens.operators.filters import (
    active_vehicles,
    delayed_vehicles,
    drop_null_rows,
)
from fleetlens.operators.graphs import find_roots
from fleetlens.operators.joins import as_of_join
from fleetlens.operators.slices import (
    SLICE_COL,
    running_max,
    slice_window,
    top_n_per_group,
    apply_with_overlap,
)
from fleetlens.operators.timeline import ARRIVAL_ORDER, VEHICLE_KEYS
from fleetlens.operators.tracks import NeighbourSpec, build_active_track
from fleetlens.sources.storage import materialize

EPISODE_MAX_GAP_MS = 5 * MINUTE_MS
SEVERE_DELAY_MINUTES = 3


def line_punctuality_rollup(reports: DataFrame) -> DataFrame:
    """Roll up early, on-time and delayed stop arrivals by date, vehicle type and line.

    ``grain`` identifies the aggregation level: ``line``, ``vtype``, ``date`` or ``total``. Counting arrivals
    rather than reports avoids overweighting vehicles that report frequently.
    """
    rollup_cols = ("event_date", "vtype", "lineid")
    outcomes = {"early": "delay < 0", "on_time": "delay = 0", "delayed": "delay > 0"}
    per_vehicle = (
        stop_arrivals(reports, ["delay"], ["vtype", "lineid"])
        .withColumn("event_date", utc_date("lastupdate"))
        .groupBy(*rollup_cols, "id")
        .agg(
            count("*").alias("arrivals"),
            F.sum("delay").alias("total_delay"),
            *(
                expr(f"count_if({condition}) AS {outcome}")
                for outcome, condition in outcomes.items()
            ),
        )
    )
    return (
        per_vehicle.rollup(*rollup_cols)
        .agg(
            expr(
                "decode(grouping_id(), 0, 'line', 1, 'vtype', 3, 'date', 'total') AS grain"
            ),
            F.sum("arrivals").alias("arrivals"),
            count_distinct("id").alias("vehicles"),
            *(F.sum(outcome).alias(outcome) for outcome in outcomes),
            expr("sum(total_delay) / sum(arrivals) AS mean_delay"),
        )
        .select("grain", *rollup_cols, "arrivals", "vehicles", *outcomes, "mean_delay")
    )


def worst_delayed_per_window(
    reports: DataFrame,
    top_n: int = 3,
    size_ms: int = delays.SLIDING_WINDOW_MS,
    slide_ms: int = delays.SLIDE_MS,
) -> DataFrame:
    """Return the ``top_n`` most delayed vehicles per sliding window, attributing task 4's maximum to vehicles.

    ``lastupdate`` is the last time in the window at which the vehicle had its ``max_delay``. Ties go to the
    smaller id. A vehicle in a window's top N is also in the top N of each pane in which it had that delay,
    so only each pane's top N rows are exploded into windows.
    """

    def get_top_delayed(df: DataFrame, period_col: str) -> DataFrame:
        max_delays = df.groupBy(period_col, "id").agg(
            F.max(struct("max_delay", "lastupdate")).alias("worst")
        )
        return top_n_per_group(
            max_delays.select(period_col, "id", "worst.*"),
            [period_col],
            [desc("max_delay"), "id"],
            top_n,
        )

    delayed = delayed_vehicles(
        active_vehicles(reports, "id", "lastupdate")
    ).withColumnRenamed("delay", "max_delay")
    panes = get_top_delayed(
        delayed.withColumn("pane", floor_to("lastupdate", slide_ms)), "pane"
    )
    windows = panes.withColumn(
        "window_start", explode(sliding_window_starts("pane", size_ms, slide_ms))
    )
    return get_top_delayed(windows, "window_start").select(
        "window_start", "rank", "id", "max_delay", "lastupdate"
    )


def top_recovering_vehicles(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` vehicles by total delay reduction per line and date (the daily version of task 3).

    Each reduction is attributed to the line and date of the later of its two reports. Ties go to the smaller id.
    """
    group_keys = ("event_date", "lineid")
    improvements = delays.delay_improvements(
        delays.delay_changes(active_vehicles(reports), ARRIVAL_ORDER, keep=["lineid"])
    )
    totals = (
        drop_null_rows(improvements, "lineid")
        .withColumn("event_date", utc_date("lastupdate"))
        .groupBy(*group_keys, "id")
        .agg(
            count("*").alias("cuts"),
            F.sum("improvement").alias("total_improvement"),
            F.max("improvement").alias("best_improvement"),
        )
    )
    # Round to six decimals so that floating-point summation order does not affect tie-breaking.
    ranked = top_n_per_group(
        totals, group_keys, [F.round("total_improvement", 6).desc(), "id"], top_n
    )
    return ranked.select(
        *group_keys, "rank", "id", "cuts", "total_improvement", "best_improvement"
    )


def _filter_delayed_reports(track: DataFrame, threshold: float) -> DataFrame:
    """Keep reports with a delay above ``threshold``, setting ``is_onset`` if ``previous_delay`` was not above it."""
    is_onset = col("previous_delay").isNull() | (col("previous_delay") <= threshold)
    return delayed_vehicles(track, threshold).withColumn("is_onset", is_onset)


def delay_episodes(reports: DataFrame, threshold: float = 0) -> DataFrame:
    """Sessionize delayed reports into episodes, so that delays can be counted as incidents.

    An episode is a run of reports with a delay above ``threshold`` minutes and no gap over five minutes. Each
    row includes the starting line and stop, the peak delay and the time it was first reached. ``recovered`` is
    true if the episode was ended by a report at or below the threshold rather than by a reporting gap.
    """
    neighbours = NeighbourSpec(
        previous=["delay"], following=["lastupdate"], within_ms=EPISODE_MAX_GAP_MS
    )
    episodes = runs.collapse_runs(
        _filter_delayed_reports(
            build_active_track(
                reports, ["delay"], ["lineid", "laststopid"], neighbours
            ),
            threshold,
        ),
        col("is_onset"),
        lineid=runs.value_at_start("lineid"),
        onset_stopid=runs.value_at_start("laststopid"),
        peak=runs.max_value(expr("struct(delay, -lastupdate AS earliness)")),
        recovered=runs.value_at_end(expr("next_lastupdate IS NOT NULL")),
    )
    return episodes.selectExpr(
        "* EXCEPT (peak, recovered)",
        "peak.delay AS peak_delay",
        "-peak.earliness AS peak_ms",
        "recovered",
    )


def stalled_vehicles(
    reports: DataFrame, min_stall_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Find periods of at least ``min_stall_ms`` in which a vehicle en route kept reporting but reached no new stop.

    Stalls indicate the breakdowns and blocked streets that cause sudden delays. ``stopid`` is the last stop
    reached, and ``delay_gain`` is the stall's last non-null delay minus its first. A gap over five minutes
    ends a stall.
    """
    stop_cols = ("laststopid", "finalstopid")
    neighbours = NeighbourSpec(previous=stop_cols, within_ms=EPISODE_MAX_GAP_MS)
    stop_runs = runs.collapse_runs(
        build_active_track(reports, stop_cols, ["lineid", "delay"], neighbours).filter(
            "laststopid != finalstopid"
        ),
        runs.differs_from_previous(*stop_cols),
        lineid=runs.first_non_null("lineid"),
        stopid=runs.value_at_start("laststopid"),
        delay_in=runs.first_non_null("delay"),
        delay_out=runs.last_non_null("delay"),
    )
    stalls = stop_runs.filter(col("end_ms") - col("start_ms") >= min_stall_ms)
    return stalls.withColumn("delay_gain", expr("delay_out - delay_in")).drop(
        "delay_in", "delay_out"
    )


def knock_on_delay_chains(
    reports: DataFrame,
    threshold: float = SEVERE_DELAY_MINUTES,
    max_lead_ms: int = 3 * MINUTE_MS,
) -> DataFrame:
    """Trace each severe delay episode to its root episode, to distinguish primary delays from knock-on delays.

    An episode's parent is the episode of the last other vehicle to report a delay above ``threshold`` minutes
    at its starting stop, at most ``max_lead_ms`` earlier. ``depth`` is the number of hops to the root;
    an episode without a parent is its own root.
    """
    neighbours = NeighbourSpec(previous=["delay"], within_ms=EPISODE_MAX_GAP_MS)
    delayed = _filter_delayed_reports(
        build_active_track(reports, ["laststopid", "delay"], neighbours=neighbours),
        threshold,
    )
    delayed = materialize(
        delayed.select("id", "lastupdate", "laststopid", "is_onset", SLICE_COL)
    )
    episode_reports = running_max(
        delayed,
        VEHICLE_KEYS,
        ["lastupdate"],
        expr("if(is_onset, lastupdate, NULL)"),
        "start_ms",
    )
    onsets = delayed.filter("is_onset").selectExpr(
        "id", "lastupdate AS start_ms", "laststopid", "lastupdate - 1 AS lastupdate"
    )
    parent_candidates = as_of_join(
        onsets.select("laststopid", "lastupdate").distinct(),
        _last_two_vehicles(episode_reports, max_lead_ms),
        ["laststopid"],
        max_lead_ms,
    )
    edges = (
        onsets.join(parent_candidates, ["laststopid", "lastupdate"])
        .withColumn(
            "cause", expr("if(match.latest.id = id, match.runner_up, match.latest)")
        )
        .selectExpr(
            "struct(id, start_ms) AS node",
            f"if(start_ms - cause.lastupdate <= {max_lead_ms}, struct(cause.id, cause.start_ms), NULL) AS parent",
        )
    )
    return find_roots(edges).selectExpr(
        "node.*",
        "parent.id AS parent_id",
        "root.id AS root_id",
        "root.start_ms AS root_start_ms",
        "depth",
    )


def _last_two_vehicles(episode_reports: DataFrame, within_ms: int) -> DataFrame:
    """Return the ``latest`` report per stop and timestamp, and the latest from another vehicle as ``runner_up``.

    Ties on timestamp go to the smallest id. Keeping two vehicles lets the caller exclude a self-match
    and still find the latest report from a different vehicle.
    """
    report = struct("id", "start_ms", "lastupdate")
    stop_window = slice_window(["laststopid"], ["lastupdate", desc("id")])
    previous_vehicle_report = when(
        lag("id").over(stop_window) != col("id"), lag(report).over(stop_window)
    )
    runner_up = last(previous_vehicle_report, ignorenulls=True).over(stop_window)
    candidates = top_n_per_group(
        episode_reports, ["laststopid", "lastupdate"], ["id"], 2
    )
    return (
        apply_with_overlap(
            candidates,
            lambda df: df.withColumn("runner_up", runner_up),
            before_ms=within_ms,
        )
        .filter("rank = 1")
        .select("laststopid", "lastupdate", report.alias("latest"), "runner_up")
    )
