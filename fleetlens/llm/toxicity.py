"""Toxicity scoring with a factorization machine over hashed terms.

Besides a weight for each term, the model learns pairwise interactions, such as an insult combined with the name
of a group, where each alone is harmless. Terms are lowercased alphanumeric tokens and their prefixes, which act
as language-independent stems. A term's feature value is log1p of its occurrences per hundred words, so that
neither text length nor a single repeated word dominates a score.

The model has a fixed-size vocabulary and is trained on a bounded sample. It is then broadcast, and scoring is
a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from fleetlens.llm.arrays import (
    WorkerSingleton,
    hash_strings,
    list_array,
    run_starts,
    map_slices,
    split_words,
    struct_array,
    text_slices_with_cleanup,
)
from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize, scratch_folder

register_module_by_value(__name__)

STEM_LENGTHS = (3, 4, 5, 6)
PASSAGE_WORDS = 100

_HASH_BITS = 36


def _extract_terms(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield distinct hashes and each occurrence's hash and word index, for whole tokens and each stem length."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    terms = tokens.flatten()
    word_indices = pc.list_parent_indices(tokens).to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    for stem_length in (0, *STEM_LENGTHS):
        long_enough = lengths >= max(stem_length, 1)
        encoded = pc.utf8_slice_codeunits(
            terms.filter(long_enough), 0, stem_length or None
        ).dictionary_encode()
        hashes = (
            hash_strings(encoded.dictionary) + np.uint64(stem_length)
        ) % 2**_HASH_BITS
        yield hashes.astype(np.int64), encoded.indices.to_numpy(), word_indices[
            long_enough
        ]


def term_vectors(texts: pa.Array, vocabulary: np.ndarray | None = None) -> SparseRows:
    """Build sparse vectors of hashed terms. Given a ``vocabulary``, keep only its terms and use their indices in it."""
    words = split_words(texts)
    terms, word_indices = [], []
    for hashes, hash_indices, parent_indices in _extract_terms(words.distinct):
        feature_ids = (
            hashes
            if vocabulary is None
            else pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocabulary = feature_ids[hash_indices] >= 0
        terms.append(feature_ids[hash_indices[in_vocabulary]])
        word_indices.append(parent_indices[in_vocabulary])
    word_indices = np.concatenate(word_indices)
    terms_by_word = np.concatenate(terms)[np.argsort(word_indices, kind="stable")]
    term_lists = list_array(
        terms_by_word, np.bincount(word_indices, minlength=len(words.distinct))
    ).take(words.ids)
    text_indices = np.repeat(words.owners(), term_lists.value_lengths().to_numpy())
    pairs = np.sort(text_indices << _HASH_BITS | term_lists.flatten().to_numpy())
    starts = run_starts(pairs)
    text_indices, terms = np.divmod(pairs[starts], 2**_HASH_BITS)
    term_frequencies = (
        np.diff(starts, append=len(pairs))
        / np.maximum(words.per_text / PASSAGE_WORDS, 1)[text_indices]
    )
    return SparseRows(
        terms,
        np.log1p(term_frequencies),
        np.bincount(text_indices, minlength=len(texts)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of hashed terms, in feature order."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.machine.probabilities(term_vectors(texts, self.terms)))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices_with_cleanup(batch["text"]):
            terms, _, sizes = term_vectors(batch["text"][row_slice])
            pairs = np.sort(
                terms << 1 | np.repeat(batch["label"][row_slice].to_numpy(), sizes)
            )
            starts = run_starts(pairs >> 1)
            text_counts = np.diff(starts, append=len(pairs))
            toxic_counts = np.add.reduceat(pairs & 1, starts)
            yield pa.record_batch(
                {
                    "term": pairs[starts] >> 1,
                    "texts": text_counts,
                    "toxic": toxic_counts,
                }
            )


def _select_terms(
    examples: DataFrame, num_informative: int, num_common: int
) -> np.ndarray:
    """Select the top terms by G-test against the label, plus the most frequent, which may matter only in interactions."""
    toxic_rate = examples.agg(avg("label")).first()[0] or 0.0
    partial_counts = examples.mapInArrow(
        _count_terms, "term bigint, texts bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts = materialize(counts.filter("texts > 1"))
    g_score = sum(
        coalesce(observed * log(try_divide(observed, col("texts") * prior)), lit(0.0))
        for observed, prior in (
            (col("toxic"), toxic_rate),
            (expr("texts - toxic"), 1 - toxic_rate),
        )
    )
    informative = counts.orderBy(g_score.desc(), "term").limit(num_informative)
    selected = informative.union(
        counts.orderBy(desc("texts"), "term").limit(num_common)
    )
    return np.unique(np.array([row.term for row in selected.collect()], np.int64))


def _sparse_rows_to_lists(rows: SparseRows) -> pa.ListArray:
    entries = {
        "feature": rows.features.astype(np.int32),
        "value": rows.values.astype(np.float32),
    }
    return list_array(struct_array(entries), rows.sizes)


def _lists_to_sparse_rows(lists: pa.ListArray) -> SparseRows:
    features, values = lists.flatten().flatten()
    return SparseRows(
        features.to_numpy(), values.to_numpy(), lists.value_lengths().to_numpy()
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    informative_terms: int = 1024,
    common_terms: int = 128,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` distinct labelled texts are used, sampled by hash. Terms are counted in Spark, and
    only the feature values for the ``informative_terms`` and ``common_terms`` are collected to the driver.
    Null ids and labels are ignored, and an id with conflicting labels is toxic. Without labels nothing is toxic.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean")).cast("bigint").alias("label")
    )
    sampled = sampled.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = documents.select("doc_id", _valid_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    with scratch_folder(documents.sparkSession, "toxicity"):
        examples = materialize(labelled.select("text", "label").distinct())
        terms = _select_terms(examples, informative_terms, common_terms)

        @arrow_udf("array<struct<feature:int,value:float>>")
        def vectorize(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda text_slice: _sparse_rows_to_lists(
                    term_vectors(text_slice, terms)
                ),
                texts,
            )

        sample_key = xxhash64("text", "label").alias("lot")
        vectorized = materialize(
            examples.select(sample_key, "label", vectorize("text").alias("vector"))
        )
        table = vectorized.orderBy("lot").limit(max_examples).toArrow()
    rows = _lists_to_sparse_rows(table["vector"].combine_chunks())
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            rows, table["label"].to_numpy(), len(terms), training
        ),
    )


def toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic, independent of other rows. Empty text is scored by the bias alone."""
    shared_model = WorkerSingleton(
        documents.sparkSession, ToxicityModel, model.terms, model.machine
    )

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return map_slices(shared_model.get().scores, texts)

    return toxicity(_valid_text())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return documents.filter(toxicity_score(documents, model) < threshold)
