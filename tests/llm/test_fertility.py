"""Tests for text and fertility metrics against a Python reference, and for band filtering. Corrupted texts are synthetic."""

import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import avg, col

from fleetlens.llm import fertility, queries
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.text_statistics import COUNTS
from fleetlens.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    vocabulary_path,
)
from fleetlens.sources.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

ENGLISH_WORDS = "the of and to in is that for it with as was on be by at this have from or one had not but what all".split()
ENGLISH_WORDS += "were when there can which their said people water house world school morning river market letter".split()
FINNISH_WORDS = "kirjastossa järvellä yliopiston ystävällinen rautatieasema kesämökki hyvää päivää työskentelee".split()


@pytest.fixture(scope="module")
def vocabularies():
    return {
        "pieces": vocabulary_path(SENTENCEPIECE_FILE),
        "bytes": vocabulary_path(BYTE_BPE_FILE),
    }


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_fertility(model, text):
    tokens = [token for word in split_words(text) for token in model.encode(word)]
    chunks = [tokens[start : start + 128] for start in range(0, len(tokens), 128)]
    entropy = sum(
        count * math.log2(len(chunk) / count)
        for chunk in chunks
        for count in Counter(chunk).values()
    )
    max_entropy = sum(len(chunk) * math.log2(len(chunk)) for chunk in chunks)
    totals = (
        sum(len(word) + 1 for word in split_words(text)),
        sum(map(model.is_byte, tokens)),
    )
    return (
        len(tokens),
        *(total / max(len(tokens), 1) for total in totals),
        entropy / max(max_entropy, 1),
    )


def test_metrics_match_reference_on_edge_cases(spark, vocabularies):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "b c d",
        "e f b c d e f",
        *(generate_text(rng, 90, 3) for _ in range(9)),
    ]
    texts += [generate_text(rng, 50_000), "x" * 5000]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "N_WORDS", "script", "_fields"
    )
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies["pieces"])
    for row in fertility.compute_text_metrics(docs_df, vocabularies).collect():
        assert tuple(row[name] for name in COUNTS) == reference_counts(row.text)
        assert [metrics.vocabulary for metrics in row.fertility] == ["pieces", "bytes"]
        assert tuple(row.fertility[0])[1:] == pytest.approx(
            reference_fertility(model, row.text)
        )
        assert row["_fields"] == "mine"


def test_detects_dominant_script(spark, vocabularies):
    texts = [
        "Это русский текст, ok",
        "«Ελληνικά» 12345678901",
        "漢字 漢字 a",
        "plain été",
        "123 !?",
        "ᚠᚢᚦ",
        None,
    ]
    metrics_df = fertility.compute_text_metrics(
        documents(spark, enumerate(texts)), vocabularies
    )
    scripts = [
        script for _, script in collect_sorted_rows(metrics_df, "doc_id", "script")
    ]
    assert scripts == ["Cyrillic", "Greek", "Han", "Latin", "Other", "Other", "Other"]


def test_bands_are_applied_per_language(spark, vocabularies):
    rng = random.Random(1)

    def sample_text(words):
        return " ".join(rng.choices(words, k=300))

    clean = [
        *((sample_text(ENGLISH_WORDS), "en") for _ in range(120)),
        *((sample_text(FINNISH_WORDS), "fi") for _ in range(35)),
    ]
    clean += [
        *[(sample_text(ENGLISH_WORDS), "en")] * 150,
        (sample_text(ENGLISH_WORDS), None),
        (sample_text(ENGLISH_WORDS), "rare"),
    ]
    clean += [(sample_text("αβγδεζηθικλ"), "el")]
    corrupted = [
        sample_text(FINNISH_WORDS),
        sample_text(ENGLISH_WORDS).upper(),
        sample_text(ENGLISH_WORDS).replace(" ", "| "),
        sample_text([*ENGLISH_WORDS, *"𐍈𐌰𐌱𐌲𐌳"]),
    ]
    corrupted += ["too short", " ".join(ENGLISH_WORDS[:9] * 30), None]
    labelled = [
        *((text, "en") for text in corrupted),
        (sample_text(ENGLISH_WORDS).upper(), None),
        *clean,
    ]
    rows = [(n, *row) for n, row in enumerate(labelled)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "group", "kept", "language_bands"
    )
    metrics_df = materialize(fertility.compute_text_metrics(docs_df, vocabularies))
    result_df = fertility.apply_bands(metrics_df, fertility.fit_bands(metrics_df))
    rejected = collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "base_failed", "outside", "group"
    )
    assert [(row[0], row[1], row[3]) for row in rejected] == [
        (n, n in (4, 5, 6), "mine") for n in range(8)
    ]
    for row, metric in zip(
        rejected, ["chars_per_token", "chars_per_token", "entropy", "fallback_share"]
    ):
        assert f"pieces:{metric}" in row[2]


def test_empty_input(spark, vocabularies):
    metrics_df = fertility.compute_text_metrics(documents(spark, []), vocabularies)
    assert (
        fertility.apply_bands(metrics_df, fertility.fit_bands(metrics_df)).collect()
        == []
    )


def test_query_agrees_with_quality_labels(spark, medium_tables):
    labels_df = read_corpus(spark, medium_tables, "labels")
    result_df = queries.fertility_verdicts(spark, medium_tables).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        result_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2
