"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the table directory. Its result is
materialized to shared storage, so losing an executor only reruns that executor's tasks in the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from fleetlens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.queries import source_weights, toxicity_model
from fleetlens.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path
from fleetlens.sources.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return toxicity.drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one document per SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and interleave documents so that each source has its target share of the word count."""
    return mixing.plan_mix(docs, source_weights).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE ``token_ids``; ``round_trips`` flags whether they decode to the original."""
    decoded = bpe.encode_and_decode(docs, vocabulary_path(BYTE_BPE_FILE))
    round_trips = expr("decoded = cast(coalesce(text, '') AS binary) AS round_trips")
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return decoded.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", round_trips
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
