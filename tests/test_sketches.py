"""Tests that sketch estimates stay within their error bounds on groups too large for exact results."""

import numpy as np
import pytest

from fleetlens.analytics import sketches
from fleetlens.plans import sketches as plans
from tests.builders import DAY
from tests.comparison import connect_duckdb


@pytest.fixture(scope="module")
def busy_days(spark):
    """Synthetic reports from 50,000 vehicles at one stop, received in one hour. Two vehicles send 5% and 3.9% of them."""
    return spark.range(300_000).selectExpr(
        "CASE WHEN id % 1000 < 50 THEN 'flood' WHEN id % 1000 < 89 THEN 'chatty' ELSE string(id % 50021) END AS id",
        f"id % 3 * {DAY} AS lastupdate",
        "timestamp_ntz'2025-03-09 02:30:00' AS received_at",
        "pow(id * 7919 % 100003 / 1d, 1 + id % 3) AS delay",
        "1L AS lineid",
        "1L AS laststopid",
        "'false' AS isinactive",
    )


def groups(reports):
    reports_pdf = reports.toPandas()
    return [
        reports_pdf,
        *(daily_pdf for _, daily_pdf in reports_pdf.groupby("lastupdate")),
    ]


def test_quantile_rank_error_is_within_one_percent(busy_days):
    estimates = (
        sketches.delay_quantiles(sketches.daily_delay_sketches(busy_days))
        .orderBy("event_date")
        .collect()
    )
    for estimate, group in zip(estimates, groups(busy_days), strict=True):
        assert estimate.reports == len(group)
        ranks = [
            np.mean(group["delay"] <= value)
            for value in (estimate.p50, estimate.p90, estimate.p99)
        ]
        assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.01)


def test_distinct_count_error_is_within_five_percent_with_bounded_sketch_size(
    busy_days,
):
    daily_sketches = sketches.daily_stop_sketches(busy_days)
    assert max(len(row.sketch) for row in daily_sketches.collect()) < 17_000
    estimates = [
        row.vehicles
        for row in sketches.vehicles_per_stop(daily_sketches)
        .orderBy("event_date")
        .collect()
    ]
    assert estimates == pytest.approx(
        [group["id"].nunique() for group in groups(busy_days)], rel=0.05
    )


def test_flooding_is_detected_at_threshold_but_not_well_below(busy_days):
    (heavy_hitter,) = sketches.flooding_vehicles(busy_days).collect()
    assert (heavy_hitter.hour_start, heavy_hitter.id, heavy_hitter.hour_reports) == (
        1_741_485_600_000,
        "flood",
        300_000,
    )
    assert heavy_hitter.reports == pytest.approx(15_000, abs=3_000)


def test_estimates_are_exact_for_small_groups_with_edge_cases(
    spark, awkward_tables, tmp_path
):
    active_sql = "(SELECT *, epoch_ms(lastupdate)::DATE AS day FROM position_reports WHERE lower(isinactive) != 'true')"
    quantiles_sql = f"""SELECT lineid, day, count(*),
                           quantile_disc(delay, 0.5), quantile_disc(delay, 0.9), quantile_disc(delay, 0.99)
                    FROM {active_sql} WHERE COLUMNS(['lineid', 'day', 'delay']) IS NOT NULL
                    GROUP BY lineid, ROLLUP (day)"""
    vehicles_sql = f"""SELECT laststopid, day, count(*), count(DISTINCT id)
                   FROM {active_sql} WHERE COLUMNS(['laststopid', 'day', 'id']) IS NOT NULL
                   GROUP BY laststopid, ROLLUP (day)"""
    flooding_sql = """SELECT epoch_ms(date_trunc('hour', received_at)) AS hour, id,
                       sum(count(*)) OVER (PARTITION BY hour) AS total, count(*) AS own
                FROM position_reports WHERE id IS NOT NULL
                GROUP BY 1, 2 QUALIFY 20 * own >= total"""
    results = {
        quantiles_sql: plans.approx_delay_quantiles(spark, awkward_tables),
        vehicles_sql: plans.approx_vehicles_per_stop(
            spark, awkward_tables, f"{tmp_path}/daily"
        ),
        flooding_sql: plans.approx_flooding_vehicles(spark, awkward_tables),
    }
    for reference_sql, result in results.items():
        assert set(map(tuple, result.collect())) == set(
            connect_duckdb(awkward_tables).sql(reference_sql).fetchall()
        )
