"""Tests for invariants that must hold across query results for any input data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from fleetlens.operators import cadence, delays
from fleetlens.operators.filters import (
    active_vehicles,
    delayed_vehicles,
    drop_null_rows,
)
from fleetlens.operators.timeline import ARRIVAL_ORDER
from fleetlens.plans import quality, service
from fleetlens.sources.tables import read_reports
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def reports(spark, awkward_tables):
    return active_vehicles(read_reports(spark, awkward_tables))


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize(
    "operator",
    [delays.delay_changes, delays.delay_extremes, cadence.report_gap_extremes],
)
def test_results_are_independent_of_row_order_and_partitioning(reports, operator):
    shuffled_df = reports.repartition(5, "received_at").sortWithinPartitions(
        xxhash64("received_at")
    )
    assert_same_table(operator(shuffled_df).toArrow(), operator(reports).toArrow())


@pytest.mark.parametrize(
    "selection", [delays.settled_delay_changes, delays.latest_delay_improvement]
)
def test_settled_and_latest_changes_are_subsets_of_all_changes(reports, selection):
    changes_df = delays.delay_changes(reports, ARRIVAL_ORDER)
    assert (
        selection(reports, order=ARRIVAL_ORDER)
        .select(*changes_df.columns)
        .exceptAll(changes_df)
        .isEmpty()
    )


def test_each_delayed_report_is_counted_in_eighteen_windows(reports):
    delayed_df = delayed_vehicles(drop_null_rows(reports, "lastupdate"))
    assert (
        total(delays.delay_extremes(reports), "elements_len") == 18 * delayed_df.count()
    )


def test_late_report_count_matches_lateness_audit(spark, awkward_tables):
    audit_df = quality.lateness_allowance_audit(spark, awkward_tables).filter(
        "allowance_s = 20"
    )
    assert quality.late_reports(spark, awkward_tables).count() == total(
        audit_df, "late_reports"
    )


def test_punctuality_rollup_totals_match_across_grains(spark, awkward_tables):
    grain_totals = (
        service.line_punctuality_rollup(spark, awkward_tables)
        .groupBy("grain")
        .sum("arrivals")
        .collect()
    )
    assert (
        len(grain_totals) == 4 and len({arrivals for _, arrivals in grain_totals}) == 1
    )
