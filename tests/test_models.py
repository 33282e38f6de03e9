"""Tests for ML models: labels against brute-force results, accuracy on held-out data, and reuse of saved models."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from fleetlens import Until
from fleetlens.jobs import predictions
from fleetlens.models import (
    examples,
    route_matching,
    route_shapes,
    stop_clusters,
    unit_health,
)
from fleetlens.models.delay_forecast import DelayForecast
from fleetlens.models.delay_recovery import DelayRecovery
from fleetlens.models.final_stop_eta import FinalStopEta
from fleetlens.operators.spatial import route_segments
from fleetlens.plans import learning, load_sql
from fleetlens.sources.tables import read_reports, read_table
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T0,
    make_df,
    make_timestamp,
    with_received_at,
    make_report,
    values,
    write_tables,
)
from tests.comparison import assert_same_table, connect_duckdb


@pytest.mark.parametrize(
    "name", ["future_delay_examples", "recovery_examples", "final_stop_examples"]
)
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_labels_match_brute_force_search_of_later_reports(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(tables_dir).sql(load_sql(name)).to_arrow_table()
    actual_df = getattr(examples, name)(read_reports(spark, tables_dir)).select(
        *expected.column_names
    )
    assert expected.num_rows > 0
    assert_same_table(actual_df.toArrow(), expected)


@pytest.fixture(scope="module")
def shuttle_tables(tmp_path_factory):
    """Write tables for a synthetic shuttle whose delay grows a minute at each of 8 stops and resets at the terminus.

    The reports include duplicates, corrections, nulls, one-day delays and clock resets.
    """
    rng, rows = random.Random(3), []
    for vehicle, start_offset in (("a", -DAY), ("b", -DAY + 7 * SECOND), ("c", HOUR)):
        for n in range(720):
            trip, stop_seq = divmod(n // 4, 9)
            stop, final_stop = (stop_seq, 8) if trip % 2 else (8 - stop_seq, 0)
            event_time_ms = learning.TRAIN_UNTIL_MS + start_offset + 30 * SECOND * n
            rows.append(
                make_report(
                    vehicle,
                    event_time_ms,
                    routeid=final_stop,
                    laststopid=stop,
                    finalstopid=final_stop,
                    delay=float(stop_seq),
                )
            )
    edge_cases = [
        {},
        {"delay": None},
        {"delay": 1440.0},
        {"laststopid": None},
        {"id": None},
        {"lastupdate": 5},
    ]
    rows += [row | rng.choice(edge_cases) for row in rng.sample(rows, 150)]
    return write_tables(
        tmp_path_factory.mktemp("shuttle"), position_reports=with_received_at(rows)
    )


def test_shuttle_delay_forecast_mae_is_under_one_minute(spark, shuttle_tables):
    scored_pdf = learning.delay_forecast(spark, shuttle_tables).toPandas()
    assert len(scored_pdf) == 710
    assert (scored_pdf["predicted_delay"] - scored_pdf["actual_delay"]).abs().mean() < 1
    assert (scored_pdf["delay"] - scored_pdf["actual_delay"]).abs().mean() > 3


def test_shuttle_eta_error_is_under_one_stop_interval(spark, shuttle_tables):
    scored_pdf = learning.final_stop_eta(spark, shuttle_tables).toPandas()
    assert len(scored_pdf) == 640
    assert (
        scored_pdf["predicted_ms"] - scored_pdf["actual_ms"]
    ).abs().max() < 2 * MINUTE


def test_shuttle_delay_recovery_is_predicted_near_terminus(spark, shuttle_tables):
    scored_pdf = learning.delay_recovery_classifier(spark, shuttle_tables).toPandas()
    assert 0.3 < scored_pdf["recovered"].mean() < 0.7
    assert ((scored_pdf["probability"] > 0.5) == scored_pdf["recovered"]).mean() > 0.95


@pytest.mark.parametrize(
    ("plan", "key", "figure"),
    [
        (learning.stop_delay_clusters, ["stopid"], "cluster"),
        (learning.faulty_unit_detection, ["id"], "score"),
        (
            learning.match_tracks_to_routes,
            ["id", "lastupdate"],
            "if(routeid IS NULL, 0, progress_m)",
        ),
        (learning.learn_route_shapes, ["routeid", "point_no"], "along_m"),
    ],
)
def test_edge_cases_produce_one_finite_value_per_key(
    spark, awkward_tables, plan, key, figure
):
    result_pdf = (
        plan(spark, awkward_tables)
        .selectExpr(*key, f"double({figure}) AS figure")
        .toPandas()
    )
    assert len(result_pdf) > 0 and not result_pdf.duplicated(key).any()
    assert np.isfinite(result_pdf["figure"]).all()


def make_unseen_stop_reports(spark):
    """Build reports with stops that are absent from the training data."""
    return make_df(
        spark,
        [
            make_report("new", T0, laststopid=-1, finalstopid=-2),
            make_report("new", T0, finalstopid=None),
        ],
    )


def test_delay_forecast_beats_persistence_baseline(spark, medium_tables, tmp_path):
    scored_pdf = learning.delay_forecast(
        spark, medium_tables, f"{tmp_path}/model"
    ).toPandas()
    actual = scored_pdf["actual_delay"]
    model_error, baseline_error = (
        np.linalg.norm(scored_pdf[column] - actual)
        for column in ("predicted_delay", "delay")
    )
    assert model_error < 0.7 * baseline_error
    loaded_model = DelayForecast.load(spark, f"{tmp_path}/model")
    assert values(
        loaded_model.predict(make_unseen_stop_reports(spark)), "predicted_delay"
    ) == pytest.approx([1.5, 1.5], abs=1)


def test_final_stop_eta_beats_constant_baseline(spark, medium_tables, tmp_path):
    scored_pdf = learning.final_stop_eta(
        spark, medium_tables, f"{tmp_path}/model"
    ).toPandas()
    actual = scored_pdf["actual_ms"].to_numpy()
    assert (
        np.abs(scored_pdf["predicted_ms"].to_numpy() - actual).mean()
        < 0.35 * np.abs(np.median(actual) - actual).mean()
    )
    loaded_model = FinalStopEta.load(spark, f"{tmp_path}/model")
    assert all(
        0 < ms < HOUR
        for ms in values(
            loaded_model.predict(make_unseen_stop_reports(spark)), "predicted_ms"
        )
    )


def test_recovery_probabilities_separate_classes(spark, medium_tables, tmp_path):
    scored_pdf = learning.delay_recovery_classifier(
        spark, medium_tables, f"{tmp_path}/model"
    ).toPandas()
    negative_scores, positive_scores = (
        group.to_numpy() for _, group in scored_pdf.groupby("recovered")["probability"]
    )
    assert np.mean(positive_scores[:, None] > negative_scores) > 0.85
    assert scored_pdf["probability"].mean() == pytest.approx(
        scored_pdf["recovered"].mean(), abs=0.05
    )
    loaded_model = DelayRecovery.load(spark, f"{tmp_path}/model")
    assert all(
        0 < probability < 1
        for probability in values(
            loaded_model.predict(make_unseen_stop_reports(spark)), "probability"
        )
    )


@pytest.mark.parametrize("name", predictions.PREDICTORS)
def test_saved_model_streaming_predictions_match_batch(
    spark, awkward_tables, tmp_path, name
):
    reports_df = read_reports(spark, awkward_tables)
    model_dir = f"{tmp_path}/model"
    predictions.train_model(name, reports_df, model_dir)
    for _ in range(2):
        predictions.keep_predictions(
            spark, name, awkward_tables, model_dir, str(tmp_path), Until.CAUGHT_UP
        )
    expected = predictions.score_reports(name, reports_df, model_dir).toArrow()
    assert expected.num_rows > 0 and np.isfinite(expected[2].to_numpy()).all()
    assert_same_table(
        predictions.read_predictions(spark, name, str(tmp_path)).toArrow(), expected
    )


def test_streaming_eta_beats_constant_baseline_on_held_out_day(spark, medium_tables):
    held_out_df = examples.final_stop_examples(
        read_reports(spark, medium_tables)
    ).where(col("lastupdate") >= learning.TRAIN_UNTIL_MS)
    scored_pdf = (
        learning.final_stop_eta_stream(spark, medium_tables)
        .join(held_out_df, ["id", "lastupdate"])
        .toPandas()
    )
    actual = scored_pdf["actual_ms"].to_numpy()
    assert (
        np.abs(scored_pdf["predicted_ms"].to_numpy() - actual).mean()
        < 0.35 * np.abs(np.median(actual) - actual).mean()
    )


def test_predictions_have_no_leakage_from_future_reports(
    spark, medium_tables, tmp_path
):
    cutoff_ms = learning.TRAIN_UNTIL_MS + 8 * HOUR
    modified_df = read_reports(spark, medium_tables).withColumn(
        "delay", expr(f"if(lastupdate > {cutoff_ms}, 50, delay)")
    )
    modified_df.write.parquet(f"{tmp_path}/position_reports.parquet")
    expected, actual = (
        learning.delay_forecast(spark, tables_dir)
        .where(col("lastupdate") <= cutoff_ms)
        .drop("actual_delay")
        .toArrow()
        for tables_dir in (medium_tables, str(tmp_path))
    )
    assert expected.num_rows > 0
    assert_same_table(actual, expected)


def test_stop_clusters_have_low_variance_and_are_ordered_by_delay(spark, medium_tables):
    stops = learning.stop_delay_clusters(spark, medium_tables)
    expected_profiles = (
        connect_duckdb(medium_tables)
        .sql(load_sql("stop_delay_profiles"))
        .to_arrow_table()
    )
    assert_same_table(stops.drop("cluster").toArrow(), expected_profiles)
    stops = stops.toPandas()
    shares = stops[list(stop_clusters.DELAY_BANDS)]
    shares_by_cluster = shares.groupby(stops["cluster"])
    assert ((shares - shares_by_cluster.transform("mean")) ** 2).sum().sum() < (
        (shares - shares.mean()) ** 2
    ).sum().sum() / 2
    assert list((shares_by_cluster.mean() @ np.arange(4)).sort_values().index) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("delays", "clusters"),
    [
        ([1, 1], [0, 0]),
        ([9, 0, 9], [1, 0, 1]),
        ([0] * 30 + [9, 5, 2], [0] * 30 + [3, 2, 1]),
    ],
)
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, delays, clusters):
    reports_df = make_df(
        spark,
        [
            make_report(None, None, laststopid=stop, delay=delay)
            for stop, delay in enumerate(delays)
        ],
    )
    assert values(
        stop_clusters.stop_delay_clusters(reports_df), "stopid", "cluster"
    ) == list(enumerate(clusters))


def make_unit_reports(rng, unit_id):
    """Yield 400 synthetic reports plus duplicates for a unit, injecting the fault named by `unit_id`, if any."""
    true_time_ms = T0
    for n in range(400):
        true_time_ms += (
            500
            if unit_id == "flooding"
            else 3 * MINUTE if unit_id == "gaps" and n % 8 == 0 else 10 * SECOND
        )
        event_time_ms = (
            true_time_ms + 9 * SECOND
            if unit_id == "clock_drift"
            else n if unit_id == "clock_resets" and n % 8 == 0 else true_time_ms
        )
        lat = 42.5 if unit_id == "jumps" and n % 8 == 0 else None if n == 5 else 41.7
        for copy_index in range(
            2 if unit_id == "repeats" or rng.random() < 0.01 else 1
        ):
            yield make_report(
                unit_id,
                event_time_ms,
                lat=lat,
                received_at=make_timestamp(
                    true_time_ms + rng.randrange(500, 1500), copy_index
                ),
            )


def test_units_with_injected_faults_rank_first_with_correct_main_fault(spark):
    rng = random.Random(1)
    faults = sorted(unit_health.FAULT_METRICS)
    rows = [
        row
        for unit_id in [*faults, *map(str, range(30))]
        for row in make_unit_reports(rng, unit_id)
    ]
    rows += [make_report("seen once", T0, lat=0.0, lng=0.0), make_report(None, T0)]
    ranked_df = unit_health.rank_units_against_fleet(make_df(spark, rows))
    assert values(ranked_df, "rank") == list(range(1, 38))
    assert values(ranked_df.where("needs_repair"), "id", "main_fault") == list(
        zip(faults, faults)
    )
    assert values(ranked_df.where("needs_repair"), "rank") == list(range(1, 7))


def test_scores_units_without_measurable_lag_or_rate(spark):
    rng = random.Random(2)
    rows = [row for unit_id in "abcde" for row in make_unit_reports(rng, unit_id)]
    rows += [make_report("always reset", 10 * SECOND * n) for n in range(200)] + [
        make_report("seen once", T0)
    ]
    ranked_df = unit_health.rank_units_against_fleet(make_df(spark, rows))
    assert ranked_df.where("score IS NULL").isEmpty()
    assert values(ranked_df.where("needs_repair"), "rank", "id", "main_fault") == [
        (1, "always reset", "clock_resets")
    ]


@pytest.mark.parametrize(
    ("spoiled", "accuracy"),
    [
        ({"routeid": "NULL"}, 0.97),
        ({"routeid": "1111"}, 0.95),
        ({"routeid": "NULL", "laststopid": "NULL", "finalstopid": "NULL"}, 0.88),
    ],
)
def test_route_matching_recovers_masked_route_ids(
    spark, medium_tables, spoiled, accuracy
):
    route_stops_df, stops_df = (
        read_table(spark, medium_tables, name) for name in ("route_stops", "stops")
    )
    reports_df = read_reports(spark, medium_tables).join(
        route_segments(route_stops_df, stops_df), "routeid", "left_semi"
    )
    masked_df = reports_df.withColumns(
        {field: expr(f"bigint({value})") for field, value in spoiled.items()}
    )
    matched_df = route_matching.match_tracks_to_routes(
        masked_df, route_stops_df, stops_df
    )
    evaluation_df = matched_df.join(
        reports_df.selectExpr("id", "lastupdate", "routeid AS truth"),
        ["id", "lastupdate"],
    )
    assert evaluation_df.selectExpr("avg(int(routeid <=> truth))").first()[0] > accuracy


def make_two_way_street(spark):
    """Build route_stops and stops for a synthetic 1,112 m north-south street with one route in each direction."""
    stops = [
        {"stopid": stop, "lat": 41.7 + 0.005 * stop, "lng": -36.2} for stop in range(3)
    ]
    routes = {1: (0, 1, 2), 2: (2, 1, 0)}
    route_stops = [
        {"routeid": route, "stop_seq": n, "stopid": routes[route][n]}
        for route in routes
        for n in range(3)
    ]
    return make_df(spark, route_stops, "route_stops"), make_df(spark, stops, "stops")


def test_route_progress_is_robust_to_gps_outlier_and_wrong_route_id(spark):
    common_fields = {"laststopid": None, "finalstopid": None, "bearing": 0.0}
    northbound_reports = [
        make_report(
            "1", T0 + 20 * SECOND * n, lat=41.7 + 0.001 * n, routeid=2, **common_fields
        )
        for n in range(11)
    ]
    northbound_reports[4] |= {"lng": -36.0, "routeid": None}
    off_route_report = make_report("2", T0, lat=10.0)
    matched_df = route_matching.match_tracks_to_routes(
        make_df(spark, [*northbound_reports, off_route_report]),
        *make_two_way_street(spark),
    )
    matched_pdf = matched_df.orderBy("id", "lastupdate").toPandas()
    assert list(matched_pdf["verdict"]) == ["corrected"] * 4 + ["recovered"] + [
        "corrected"
    ] * 6 + ["unmatched"]
    assert list(matched_pdf["progress_m"][:11]) == pytest.approx(
        [111.195 * n for n in range(11)], abs=0.1
    )


def test_learned_stop_locations_match_held_out_stops_table(spark, medium_tables):
    shapes_pdf = learning.learn_route_shapes(spark, medium_tables).toPandas()
    joined_pdf = shapes_pdf.merge(
        pd.read_parquet(f"{medium_tables}/stops.parquet").dropna(), on="stopid"
    )
    errors_m = np.hypot(
        (joined_pdf["lat_x"] - joined_pdf["lat_y"]) * 111_195,
        (joined_pdf["lng_x"] - joined_pdf["lng_y"]) * 83_000,
    )
    assert len(joined_pdf) > 200 and errors_m.quantile(0.95) < 10


def test_learns_curve_between_stops_despite_oversampled_detour(spark):
    def curve_offset(progress):
        return 0.001 * abs(np.sin(np.pi * progress))

    def generate_trip(vehicle, reports_per_segment, offset_sign):
        for n in range(-1, 2 * reports_per_segment + 1):
            progress = n / reports_per_segment
            position = {
                "lat": 41.7 + 0.005 * progress,
                "lng": -36.2 + offset_sign * curve_offset(progress),
                "laststopid": n // reports_per_segment,
            }
            yield make_report(
                vehicle, T0 + int(progress * 2 * MINUTE), routeid=1, **position
            )

    rows = [
        *(row for vehicle in "abc" for row in generate_trip(vehicle, 30, 1)),
        *generate_trip("flood", 900, -1),
    ]
    shape_pdf = (
        route_shapes.learn_route_shapes(
            make_df(spark, rows), make_two_way_street(spark)[0]
        )
        .orderBy("point_no")
        .toPandas()
    )
    assert list(shape_pdf["stopid"].dropna()) == [0, 1, 2] and len(shape_pdf) > 20
    assert shape_pdf["along_m"].is_monotonic_increasing
    assert list(shape_pdf["lng"] + 36.2) == pytest.approx(
        list(curve_offset((shape_pdf["lat"] - 41.7) / 0.005)), abs=5e-5
    )
