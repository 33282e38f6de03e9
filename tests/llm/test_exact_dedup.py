"""Tests for exact deduplication, with and without heavy hitters."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fleetlens.llm import exact_dedup, queries
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    connect_corpus_duckdb,
    in_order,
    collect_sorted_rows,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *["common"] * 120,
    *["frequent"] * 70,
    *(f"text {n // 2}" for n in range(100)),
    "long" * 10**5,
]
ROWS = [
    *enumerate(TEXTS),
    (None, "common"),
    *[(999, "common"), (998, "twice"), (None, "no id")] * 2,
]


def test_misra_gries_counts_are_within_error_bound():
    rng = random.Random(0)
    stream = [str(int(rng.paretovariate(0.7))).encode() for _ in range(5000)]
    batches = [
        pa.record_batch({"digest": stream[start : start + 100]})
        for start in range(0, 5000, 100)
    ]
    summary = dict(
        zip(
            *pa.Table.from_batches(exact_dedup.misra_gries(batches, 9))
            .to_pydict()
            .values()
        )
    )
    assert 0 < len(summary) <= 9
    assert all(
        0 <= count - summary.get(digest, 0) <= 500
        for digest, count in Counter(stream).items()
    )


def test_find_heavy_hitters_returns_only_frequent_digests(spark):
    digests_df = documents(spark, enumerate(TEXTS[1:])).select(
        col("text").cast("binary").alias("digest"), col("doc_id").alias("claim")
    )
    assert collect_sorted_rows(exact_dedup.find_heavy_hitters(digests_df, 5), "*") == [
        (b"common", 120, 127),
        (b"frequent", 70, 197),
    ]


@pytest.mark.parametrize("counters", [1, 5, 4096])
def test_dedup_keeps_one_row_with_max_id_regardless_of_heavy_hitter_split(
    spark, counters
):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "digest", "keep_id", "place", "claim"
    )
    expected = []
    for text in {text or "" for _, text in ROWS}:
        ids = sorted(
            (doc_id for doc_id, doc_text in ROWS if (doc_text or "") == text),
            key=lambda n: (n is not None, n),
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[-1], len(ids), rank == len(ids), digest)
            for rank, doc_id in enumerate(ids, 1)
        ]
    assert collect_sorted_rows(
        exact_dedup.mark_exact_duplicates(docs_df, counters), "*"
    ) == in_order(expected)

    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "keep_id") == in_order(
        (row[0], "mine") for row in expected if row[3]
    )


def test_empty_input(spark):
    assert exact_dedup.mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_duckdb_on_sample_corpus(spark, medium_tables):
    expected = (
        connect_corpus_duckdb(medium_tables)
        .sql(queries.load_sql("exact_copies"))
        .to_arrow_table()
    )
    assert_same_table(queries.exact_copies(spark, medium_tables).toArrow(), expected)
