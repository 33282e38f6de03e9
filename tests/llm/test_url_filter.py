"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest

from fleetlens.llm import queries, url_filter
from fleetlens.llm.url_filter import UrlClassifier, UrlFeatures
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    connect_corpus_duckdb,
    physical_plan,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"
CASES = [
    (None, "", "", None),
    ("example.com/en/", "", "", None),
    ("https://Example.COM/en/a?x=/b#c", "example.com", "/en/a", "example.com/en/"),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/"),
    ("https://example.com?to=http://a.net/es/", "example.com", "", None),
    ("://ÉX.net/fr/\nline", "Éx.net", "/fr/\nline", "net/fr/"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None),
    ("http://net/es/" + "x" * 200_000, "net", "/es/" + "x" * 200_000, "net/es/"),
]


def test_applies_longest_matching_rule_and_falls_back_to_classifier(spark):
    pages_df = table(
        spark,
        [(n, case[0]) for n, case in enumerate(CASES * 2)],
        "page_id bigint, url string",
    )
    block_all_classifier = UrlClassifier(UrlFeatures(buckets=8), np.zeros(8), bias=1.0)
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(pages_df, "host", "RULE", "_fields"),
        queries.URL_RULES,
        block_all_classifier,
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES} | {
        None: "block"
    }
    expected = [
        (n, *case[1:], verdicts[case[3]], "mine") for n, case in enumerate(CASES * 2)
    ]
    assert (
        collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict", "_fields"
        )
        == expected
    )


def test_classifier_generalizes_to_unseen_hosts_and_paths(spark):
    rng = random.Random(0)

    def generate_labelled_urls(count):
        for _ in range(count):
            parts = rng.choices(
                ["library", "recipes", "weather", "museum", "garden"], k=2
            )
            blocked = rng.random() < 0.2
            if blocked:
                parts[rng.randrange(2)] = rng.choice(["casino", "cheap-pills"])
            yield f"https://{parts[0]}{rng.randrange(999)}.example/{parts[1]}/{rng.randrange(9999)}", blocked

    train_df = table(
        spark,
        [
            *generate_labelled_urls(500),
            (None, True),
            ("https://unlabelled.example/", None),
        ],
        LABELLED_URL_SCHEMA,
    )
    classified_df = url_filter.classify_urls(
        table(spark, generate_labelled_urls(300), LABELLED_URL_SCHEMA),
        [],
        url_filter.train_url_classifier(train_df),
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 294


@pytest.mark.parametrize("rows", [[], [("https://only-one-label.example/", True)]])
def test_classifier_trained_on_fewer_than_two_classes_blocks_nothing(spark, rows):
    labelled_df = table(spark, rows, LABELLED_URL_SCHEMA)
    classified_df = url_filter.classify_urls(
        labelled_df, [], url_filter.train_url_classifier(labelled_df)
    )
    assert collect_sorted_rows(classified_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ] * len(rows)


def test_url_query_matches_duckdb_without_python_udfs_or_shuffle(spark, medium_tables):
    classified_df = queries.url_verdicts(spark, medium_tables)
    expected = (
        connect_corpus_duckdb(medium_tables)
        .sql(queries.load_sql("url_rules"))
        .to_arrow_table()
    )
    assert_same_table(classified_df.select(expected.column_names).toArrow(), expected)
    assert collect_sorted_rows(
        classified_df.filter("rule IS NULL").select("verdict").distinct(), "*"
    ) == [("allow",), ("block",)]
    assert not any(
        node in physical_plan(classified_df) for node in ("Python", "Arrow", "Exchange")
    )
