"""Tests that sliced computations match a single window over the whole group while keeping slices small."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    get,
    lag,
    lead,
    row_number,
    sort_array,
)

from fleetlens.operators import slices
from fleetlens.operators.joins import as_of_join
from fleetlens.operators.slices import SLICE_COL
from tests.builders import HOUR, MINUTE, values

ORDER = ["time", "value"]


def unsliced_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    random_rows = [
        (rng.choice("abc"), rng.randrange(-300, 900), rng.randrange(50))
        for _ in range(400)
    ]
    same_time_rows = [("a", 77, value) for value in range(300)]
    duplicate_rows = [("b", 500, 7)] * 300
    return spark.createDataFrame(
        random_rows + same_time_rows + duplicate_rows + [("d", 1, 1)],
        "key string, time long, value long",
    )


@pytest.fixture(scope="module", params=["as proposed", "crowds split"])
def cut(request, rows):
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "crowds split":
            patch.setattr(slices, "HARMLESS_SLICE_ROWS", 0)
        return slices.assign_slices(rows, ["key"], ORDER, by=floor(col("time") / 20))


def assert_same_rows(actual, expected):
    assert values(actual, *expected.columns) == values(expected, *expected.columns)


def test_only_groups_above_average_partition_size_are_skewed(rows, monkeypatch):
    assert slices.detect_skewed_groups(rows, "key", "time") is None
    monkeypatch.setattr(slices, "HARMLESS_SLICE_ROWS", 0)
    skewed_groups = (
        rows.filter(slices.detect_skewed_groups(rows, "key", "time"))
        .select("key", "time")
        .distinct()
    )
    assert values(skewed_groups, "key", "time") == [("a", 77), ("b", 500)]


def test_tied_timestamps_and_duplicate_rows_are_split_across_slices(rows, monkeypatch):
    monkeypatch.setattr(slices, "HARMLESS_SLICE_ROWS", 0)
    sizes = values(
        slices.assign_slices(rows, ["key"], ORDER, by=col("time"))
        .groupBy("key", SLICE_COL)
        .count(),
        "count",
    )
    assert sum(sizes) == 1001
    assert max(sizes) <= 1001 / 8


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (1, 2), (9, 0)])
def test_lag_and_lead_across_slices(rows, cut, before, after):
    def build_offset_columns(window):
        return {
            "back": lag("value", before).over(window),
            "ahead": lead("value", after).over(window),
        }

    sliced = slices.with_cross_slice_columns(
        cut, ["key"], ORDER, build_offset_columns, before=before, after=after
    )
    assert_same_rows(sliced, rows.withColumns(build_offset_columns(unsliced_window())))


@pytest.mark.parametrize(
    ("running", "aggregate"),
    [(slices.running_total, F.sum), (slices.running_max, F.max)],
)
def test_running_aggregates(rows, cut, running, aggregate):
    cumulative = aggregate("value").over(
        unsliced_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    assert_same_rows(
        running(cut, ["key"], ORDER, "value", "so_far"),
        rows.withColumn("so_far", cumulative),
    )


def test_preceding_top_values(rows, cut):
    output_cols = ["gold", "silver", "bronze"]
    preceding_window = unsliced_window().rowsBetween(Window.unboundedPreceding, -1)
    preceding_values = sort_array(
        collect_list("value").over(preceding_window), asc=False
    )
    expected = rows.withColumns(
        {name: get(preceding_values, index) for index, name in enumerate(output_cols)}
    )
    assert_same_rows(
        slices.with_preceding_top_values(cut, ["key"], ORDER, "value", output_cols),
        expected,
    )


@pytest.mark.parametrize("harmless", [0, 10_000])
def test_global_rank(rows, monkeypatch, harmless):
    monkeypatch.setattr(slices, "HARMLESS_SLICE_ROWS", harmless)
    order = [desc("value"), "key", "time"]
    assert_same_rows(
        slices.with_rank(rows, [], order),
        rows.withColumn("rank", row_number().over(Window.orderBy(*order))),
    )


@pytest.mark.parametrize("count", [3, 5000])
def test_top_n_per_group(rows, count):
    expected = rows.withColumn("rank", row_number().over(unsliced_window())).filter(
        col("rank") <= count
    )
    assert_same_rows(slices.top_n_per_group(rows, ["key"], ORDER, count), expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_as_of_join_matches_brute_force_search(spark, direction):
    rng = random.Random(direction)
    grid = [(key, time) for key in "ab" for time in range(-2 * HOUR, 3 * HOUR, MINUTE)]
    events, probes = rng.sample(grid, 40), [*grid, ("c", 0)]
    expected = []
    for key, time in sorted(probes):
        gaps = [
            direction * (event_time - time)
            for k, event_time in events
            if k == key and 0 <= direction * (event_time - time) <= 7 * MINUTE
        ]
        expected.append((key, time, time + direction * min(gaps) if gaps else None))
    probes, events = (
        spark.createDataFrame(side, "key string, lastupdate long")
        for side in (probes, events)
    )
    joined = as_of_join(probes, events, ["key"], 7 * MINUTE, forward=direction > 0)
    assert values(joined, "key", "lastupdate", "match.lastupdate") == expected
