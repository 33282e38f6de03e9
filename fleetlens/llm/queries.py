"""Predefined queries for the corpus operators, each taking a Spark session and the tables directory.

Where a result, or its exact portion, can be expressed in plain SQL, ``sql`` contains the equivalent DuckDB query.
"""

from importlib.resources import files
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, lower, lpad, sha2, size, to_json

from fleetlens.llm import (
    bpe,
    exact_dedup,
    fertility,
    katz,
    mixing,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from fleetlens.llm.corpus import in_fold, read_corpus
from fleetlens.llm.text_statistics import COUNTS
from fleetlens.llm.url_filter import ALLOW, BLOCK, UrlRule
from fleetlens.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    vocabulary_path,
)
from fleetlens.sources.storage import materialize

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def load_sql(name: str) -> str:
    """Load a packaged SQL statement by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source by cycling through :data:`SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def toxicity_model(documents: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled ``documents``, excluding the test fold."""
    labels = read_corpus(documents.sparkSession, tables_dir, "labels")
    return toxicity.train_toxicity_model(
        documents, labels.filter(~in_fold(TOXICITY_TEST_FOLD))
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    documents = read_corpus(spark, tables_dir, "documents")
    return bpe.encode_and_decode(documents, vocabulary_path(BYTE_BPE_FILE)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page. URLs that match a rule are the training data for classifying the rest."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    labelled = url_filter.apply_rules(pages, URL_RULES).select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    )
    classified = url_filter.classify_urls(
        pages, URL_RULES, url_filter.train_url_classifier(labelled)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capped at three epochs."""
    return mixing.plan_mix(
        read_corpus(spark, tables_dir, "documents"), source_weights
    ).usage()


def fertility_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility for two vocabularies and quality filter result."""
    vocabularies = {
        "pieces": vocabulary_path(SENTENCEPIECE_FILE),
        "bytes": vocabulary_path(BYTE_BPE_FILE),
    }
    documents = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    metrics = materialize(
        fertility.compute_text_metrics(documents, vocabularies).drop("text")
    )
    classified = fertility.apply_bands(metrics, fertility.fit_bands(metrics))
    return classified.select(
        "doc_id", *COUNTS, "base_failed", "kept", "script", "outside", "fertility"
    )


def katz_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained without the test fold."""
    return katz.katz_scores(
        read_corpus(spark, tables_dir, "documents"), ~in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(
        read_corpus(spark, tables_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the group's retained document."""
    return exact_dedup.mark_exact_duplicates(
        read_corpus(spark, tables_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction, and whether it was held out from training."""
    documents = read_corpus(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(documents, toxicity_model(documents, tables_dir))
    scored = documents.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return a summary per document."""
    return substring_dedup.remove_repeated_strings(
        read_corpus(spark, tables_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
