"""Tests for source mixing: target allocation, source scheduling and the mixed output."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fleetlens.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = {"web": 1, "books": 2, "rare": 5, None: 1, "wordless": 4}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["web"] * 150 + ["books"] * 40 + ["rare"] * 2 + [None] * 20 + ["unwanted"] * 5
    )
    regular_rows = [
        (n, generate_text(rng, rng.randrange(80)), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "books") for text in EDGE_CASE_TEXTS]
    return [
        *regular_rows,
        *edge_case_rows,
        regular_rows[190],
        (3, generate_text(rng, 5000), "en", "web"),
        (-1, " ", "en", "wordless"),
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text"))
    return with_conflicting_columns(docs_df, "size", "digest", "use", "serial")


@pytest.fixture(scope="module")
def mix(frame):
    return mixing.plan_mix(frame, WEIGHTS, block_words=64)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert mixing.allocate_capped_targets([1, 10, 89], [5, 2, 1], Fraction(100), 3) == [
        3,
        30,
        67,
    ]
    assert mixing.allocate_capped_targets([0, 60, 40], [5, 3, 1], Fraction(100), 3) == [
        0,
        75,
        25,
    ]
    assert mixing.allocate_capped_targets([10, 90], [1, 0], Fraction(100), 3) == [30, 0]


def test_every_schedule_prefix_approximates_quota_proportions(spark):
    quotas = [700, 0, 1, 290, 43]
    block_counts = Counter()
    for index, (slot, source, block) in enumerate(
        collect_sorted_rows(mixing.build_source_schedule(spark, quotas), "*")
    ):
        assert (slot, block) == (index, block_counts[source])
        block_counts[source] += 1
        assert all(
            abs(block_counts[n] - quota * (index + 1) / sum(quotas)) < 5
            for n, quota in enumerate(quotas)
        )
    assert [block_counts[source] for source in range(5)] == quotas


def test_each_source_meets_its_target(mix, rows):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(row.taken <= 3 * row.size for row in usage)
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert targets["unwanted"] == targets["wordless"] == 0
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == int(target)
    assert all(row.taken == 3 * row.size for row in usage if row.source == "rare")


def test_slots_contain_fixed_size_single_source_blocks(mix):
    slot_sizes, slot_sources = Counter(), {}
    for slot, offset, num_words, source in collect_sorted_rows(
        mix.pieces, "slot", "slot_offset", "n_words", "source"
    ):
        assert (offset, source) == (
            slot_sizes[slot],
            slot_sources.setdefault(slot, source),
        )
        slot_sizes[slot] += num_words
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    last_slots = {source: slot for slot, source in slot_sources.items()}.values()
    assert {
        num_words for slot, num_words in slot_sizes.items() if slot not in last_slots
    } == {64}


def test_mixed_documents_match_planned_word_counts(mix, frame):
    mixed_df = mix.apply(frame)
    assert mixed_df.columns == frame.columns
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        assert (row.n_chars, row.use) == (len(row.text), "mine")
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in mix.usage().collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == +planned_counts


def test_mix_is_independent_of_row_order(mix, frame):
    repartitioned_mix = mixing.plan_mix(
        frame.repartition(5, "text"), WEIGHTS, block_words=64
    )
    assert collect_sorted_rows(
        repartitioned_mix.pieces.drop("serial"), "*"
    ) == collect_sorted_rows(mix.pieces.drop("serial"), "*")


def test_empty_input(spark):
    assert mixing.plan_mix(documents(spark, []), WEIGHTS).usage().collect() == []


def test_query_assigns_source_weights_in_code_point_order(spark, medium_tables):
    source_totals_df = (
        queries.source_mix(spark, medium_tables)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
    )
    actual = collect_sorted_rows(source_totals_df, "*")
    assert [round(target / actual[2][1], 9) for _, target, _ in actual] == (
        [5, 2, 1] * len(actual)
    )[: len(actual)]
    assert all(sampled_words == int(target) for _, target, sampled_words in actual)
