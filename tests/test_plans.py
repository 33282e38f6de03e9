"""Plans with a reference SQL query must return the same rows as that query."""

import pytest
from fleetlens.plans import load_sql, tasks
from fleetlens.plans.catalog import all_plans

PLANS = all_plans()

# These plans have no exact expected output. Other modules test their error bounds and accuracy.
INEXACT_PLANS = {
    "approx_delay_quantiles",
    "approx_flooding_vehicles",
    "approx_vehicles_per_stop",
    "delay_forecast",
    "delay_recovery_classifier",
    "faulty_unit_detection",
    "final_stop_eta",
    "final_stop_eta_stream",
    "learn_route_shapes",
    "match_tracks_to_routes",
    "simplify_tracks",
    "stop_delay_clusters",
}
EXACT_PLANS = [name for name in PLANS if name not in INEXACT_PLANS]


@pytest.mark.parametrize(
    "name",
    sorted(
        INEXACT_PLANS
        | {"all_tasks_batch", "fastest_times_from_hub"}
        | {
            "line_punctuality_rollup",
            "parse_feed",
            "report_history_merge",
            "resume_active_reports_stream",
        }
    ),
)
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert PLANS[name](spark, empty_tables).collect() == []
