"""Tests for the factorization machine and toxicity scoring on held-out labels. Insults and groups are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from fleetlens.llm import queries, toxicity
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(df, model):
    return [
        score
        for _, score in collect_sorted_rows(
            df.select("doc_id", toxicity.toxicity_score(df, model)), "*"
        )
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    rows = SparseRows(
        np.array([0, 1, 2, 1, 3]), rng.uniform(0.5, 2, 5), np.array([3, 0, 2])
    )
    labels = np.array([1, 0, 0])

    def build_model(params):
        return FactorizationMachine(params[0], params[1:5], params[5:].reshape(2, 4))

    def loss(params):
        return -np.log(abs(1 - labels - build_model(params).probabilities(rows))).mean()

    initial_params = rng.normal(size=13)
    numerical_gradient = [
        (loss(initial_params + step) - loss(initial_params - step)) / 2e-6
        for step in 1e-6 * np.eye(13)
    ]
    assert build_model(initial_params).gradient(rows, labels) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    # Each word is as frequent in toxic texts as in clean ones; only the pairing differs.
    rng = random.Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1000)]
    words = ("Soggy", "dusty")
    groups = ("martians", "gnomes!")
    texts = [
        f"{generate_text(rng, 8, 40)} {words[word]}, {groups[group]}"
        for word, group in pairs
    ]
    labels = [int(word == group) for word, group in pairs]
    df = documents(spark, enumerate(texts))

    def held_out_accuracy(config):
        model = toxicity.train_toxicity_model(
            df, table(spark, enumerate(labels[:800]), LABELS_SCHEMA), training=config
        )
        return np.mean((np.array(scores(df, model)) >= 0.5)[800:] == labels[800:])

    assert held_out_accuracy(TrainingConfig()) > 0.95
    assert held_out_accuracy(TrainingConfig(factors=0)) < 0.65


def test_drop_toxic_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30) + " you NUMPTY, numpties" * (n % 4 == 0)
        for n in range(200)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 100_000)]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(150)),
        (0, 0),
        (1, None),
        (None, 1),
        (200, 0),
        (5000, 1),
    ]
    df = with_conflicting_columns(documents(spark, rows), "label", "toxic", "score")
    filtered_df = toxicity.drop_toxic(
        df, toxicity.train_toxicity_model(df, table(spark, labels, LABELS_SCHEMA))
    )
    assert filtered_df.columns == df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(210) if n % 4 or n >= 200
    ]


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_model_trained_without_labels_flags_nothing(spark, rows):
    df = documents(spark, rows)
    model = toxicity.train_toxicity_model(df, table(spark, [], LABELS_SCHEMA))
    assert all(0 < score < 0.5 for score in scores(df, model))
    assert toxicity.drop_toxic(df, model).count() == len(rows)


def test_toxicity_query_predicts_held_out_labels(spark, medium_tables):
    labelled_df = queries.toxicity_scores(spark, medium_tables).join(
        read_corpus(spark, medium_tables, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.03
