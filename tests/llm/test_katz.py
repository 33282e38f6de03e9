"""Tests for the Katz backoff model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from fleetlens.llm import queries
from fleetlens.llm.katz import (
    MAX_DISCOUNTED,
    FIXED_POINT_SCALE,
    KatzModel,
    good_turing_discounts,
    katz_scores,
)
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    connect_corpus_duckdb,
    in_order,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

END = ""


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][word] += 1
        self.discounts = {}
        for length in range(order):
            successors = (
                words
                for context, words in self.following.items()
                if len(context) == length
            )
            counts = Counter(count for words in successors for count in words.values())
            self.discounts[length] = good_turing_discounts(
                [counts[n] for n in range(MAX_DISCOUNTED + 2)]
            )
        self.probability = cache(self.probability)

    def events(self, text):
        tokens = [END, *split_words(text, lower=True), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word):
        word_counts = self.following.get(context, {})
        if word in word_counts:
            discount = (
                self.discounts[len(context)][min(word_counts[word], MAX_DISCOUNTED + 1)]
                / FIXED_POINT_SCALE
            )
            return (word_counts[word] - discount) / word_counts.total()
        backoff_mass = 1 - sum(
            self.probability(context, seen_word) for seen_word in word_counts
        )
        if not context:
            return backoff_mass
        lower_order_mass = 1 - sum(
            self.probability(context[1:], seen_word) for seen_word in word_counts
        )
        return backoff_mass / lower_order_mass * self.probability(context[1:], word)

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def test_discounts_match_katz_formula_and_sum_to_singleton_mass():
    counts = [0, 2000, 450, 190, 105, 68, 48]
    discounts = good_turing_discounts(counts)
    cutoff_ratio = 6 * 48 / 2000
    assert 1 - discounts[1] / FIXED_POINT_SCALE == pytest.approx(
        (2 * 450 / 2000 - cutoff_ratio) / (1 - cutoff_ratio), abs=1e-4
    )
    assert sum(
        n * discount for n, discount in zip(counts[:6], discounts)
    ) / FIXED_POINT_SCALE == pytest.approx(2000, abs=0.1)


@pytest.mark.parametrize(
    "counts", [[0] * 7, [0, 1, 5, 9, 9, 9, 9], [0, 90, 20, 8, 30, 2, 0]]
)
def test_irregular_counts_produce_valid_discounts(counts):
    assert all(
        0 < discount < count * FIXED_POINT_SCALE
        for count, discount in enumerate(good_turing_discounts(counts)[1:], 1)
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference(spark, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40), 900) for _ in range(150)),
        generate_text(rng, 4000),
    ]
    rows = [
        *enumerate(texts),
        *[(-3, "Always THIS pair")] * 9,
        (-4, "always that"),
        (None, "w1 w2 never-seen"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "training", "block"
    )
    actual = collect_sorted_rows(
        katz_scores(docs_df, col("doc_id") % 4 != 0, order),
        "doc_id",
        "held_out",
        "n_tokens",
        "score",
    )

    def is_held_out(doc_id):
        return doc_id is None or doc_id % 4 == 0

    reference = ReferenceKatz(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = in_order(
        (doc_id, is_held_out(doc_id), len(split_words(text)) + 1, reference.score(text))
        for doc_id, text in rows
    )
    assert actual == [(*row[:3], pytest.approx(row[3], rel=1e-9)) for row in expected]
    for context in [
        (),
        (END,),
        ("always",),
        ("w0", "w1"),
        ("always", "this"),
        ("never", "seen"),
    ]:
        total = sum(
            reference.probability(context[: order - 1], word)
            for word in [*reference.following[()], "unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    rng = random.Random(5)
    train_texts, test_texts = (
        [generate_text(rng, 30, 12) for _ in range(count)] for count in (40, 10)
    )
    KatzModel.fit(
        documents(spark, enumerate(train_texts)), f"{tmp_path}/model", order=4
    )
    scores_df = KatzModel.load(spark, f"{tmp_path}/model").score(
        documents(spark, enumerate(test_texts))
    )
    reference = ReferenceKatz(train_texts, 4)
    assert collect_sorted_rows(scores_df, "doc_id", "score") == [
        (n, pytest.approx(reference.score(text))) for n, text in enumerate(test_texts)
    ]


def test_frequent_ngrams_do_not_overflow_32_bit_tables(spark, tmp_path):
    train_texts = ["a b " * (2**32 // FIXED_POINT_SCALE + 5), "a b c", "c a b a"]
    test_texts = ["a b a b", "b a c", "a b b unseen"]
    model = KatzModel.fit(documents(spark, enumerate(train_texts)), f"{tmp_path}/model")
    reference = ReferenceKatz(train_texts, 3)
    expected = [
        (n, pytest.approx(reference.score(text))) for n, text in enumerate(test_texts)
    ]
    assert (
        collect_sorted_rows(
            model.score(documents(spark, enumerate(test_texts))), "doc_id", "score"
        )
        == expected
    )
    trigrams = model.tables[-1].shards
    assert {
        values.itemsize
        for row in trigrams.rows.collect()
        for values in trigrams.load(row.content).values()
    } == {4}


@pytest.mark.parametrize("rows", [[], [(1, "nothing was learned")]])
def test_scores_are_zero_without_training_documents(spark, rows):
    scores_df = katz_scores(documents(spark, rows), lit(False), order=2)
    assert collect_sorted_rows(
        scores_df, "n_known", "train_tokens", "base_score", "score"
    ) == [(0, 0, 0, 0)] * len(rows)


def test_query_matches_duckdb_and_outperforms_unigram_baseline(spark, small_tables):
    scores_df = queries.katz_scores(spark, small_tables)
    expected = (
        connect_corpus_duckdb(small_tables)
        .sql(queries.load_sql("unigram_scores"))
        .to_arrow_table()
    )
    assert_same_table(scores_df.select(expected.column_names).toArrow(), expected)
    for _, katz_score, base_score in (
        scores_df.groupBy("held_out").sum("score", "base_score").collect()
    ):
        assert base_score < katz_score < 0
