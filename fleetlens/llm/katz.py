"""Text scoring with a Katz backoff n-gram model whose size scales with its training corpus.

    P(w | h) = (c(h w) - discount) / c(h)     if h w was seen
             = alpha(h) * P(w | h')           otherwise, where h' is h without its first word

Discounts come from Good-Turing estimation, and each ``alpha`` redistributes exactly its context's discounted mass
to unseen words. The discounted unigram mass goes to the unknown word. Nothing is pruned or broadcast: each order
is a sharded table, and tokens back off to lower orders until an n-gram matches.

A text is tokenised into its words, with ASCII letters lowercased, followed by one end token, which also serves as
the context of the first word. Words are identified by a 64-bit hash.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetlens.llm.arrays import (
    cache_sized_slices,
    group_rows,
    hash_strings,
    narrowed,
    fast_mod,
    mix64,
    split_words,
    segment_sums,
    text_slices_with_cleanup,
)
from fleetlens.llm.blocks import (
    BLOCK_TEXT_BYTES,
    Arrays,
    Blocks,
    KeyedTable,
    Keys,
    encode_doc_ids,
    decode_doc_ids,
    compute_num_shards,
    take,
)
from fleetlens.llm.corpus import text_or_empty
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize, own_folder, write_text

register_module_by_value(__name__)

UNKNOWN, END = 0, 1

# Good-Turing discounting applies to counts up to this threshold; larger counts are considered reliable.
MAX_DISCOUNTED = 5

# Discounts are integer multiples of 1 / FIXED_POINT_SCALE, so that sums of probability mass are exact.
FIXED_POINT_SCALE = 2**16

# Reliable counts are still discounted by 0.01. Otherwise a context with only frequent successors
# would reserve no mass for unseen ones, and a single word could give a text zero probability.
_MIN_DISCOUNT = FIXED_POINT_SCALE // 100

# Every token is looked up in the top-order table, which is also the largest. Multiple passes reduce peak disk usage.
_TOP_ORDER_PASSES = 2

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, perplexity double"
)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[int]:
    """Return fixed-point discounts for counts 0 to ``MAX_DISCOUNTED + 1``; the last also applies to larger counts.

    ``counts_of_counts[r]`` is the number of n-grams seen r times. If Katz's formula would increase a count or
    remove it entirely, the cutoff is lowered. If no cutoff works, as in a tiny corpus, counts are discounted by 0.5.
    """
    n = counts_of_counts
    for cutoff in range(MAX_DISCOUNTED, 1, -1):
        if (
            all(n[1 : cutoff + 2])
            and (cutoff_ratio := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            discounts = [
                round(
                    FIXED_POINT_SCALE
                    * (r - (r + 1) * n[r + 1] / n[r])
                    / (1 - cutoff_ratio)
                )
                for r in range(1, cutoff + 1)
            ]
            if all(
                0 < discount < r * FIXED_POINT_SCALE
                for r, discount in enumerate(discounts, 1)
            ):
                return [0, *discounts] + [_MIN_DISCOUNT] * (MAX_DISCOUNTED + 1 - cutoff)
    return [0] + [FIXED_POINT_SCALE // 2] * (MAX_DISCOUNTED + 1)


def _counts_of_counts(shard: Arrays) -> np.ndarray:
    """Return a histogram of n-gram counts up to ``MAX_DISCOUNTED + 1``, with a final overflow bucket."""
    return np.bincount(
        np.minimum(shard["count"], MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3
    )


def _lookup_discounts(counts: np.ndarray, discounts: Sequence[int]) -> np.ndarray:
    return np.take(discounts, counts, mode="clip")


def _to_fixed_point(counts: np.ndarray) -> np.ndarray:
    """Convert counts to 64-bit fixed point, regardless of their integer width."""
    return counts * np.int64(FIXED_POINT_SCALE)


def _apply_discounts(counts: np.ndarray, discounts: Sequence[int]) -> np.ndarray:
    return _to_fixed_point(counts) - _lookup_discounts(counts, discounts)


def _key_names(order: int) -> list[str]:
    return [f"word_{position}" for position in range(1, order + 1)]


def _partition_ngrams(words: Keys, shards: int) -> np.ndarray:
    """Hash-partition n-grams by their shortest prefix containing a rare word, to keep shuffle data compressible.

    Ids rank words by frequency, so a word whose id exceeds the number of shards is too rare to fill a shard.
    """
    shard_ids = np.empty(len(words[0]), np.min_scalar_type(shards))
    for chunk in cache_sized_slices(len(shard_ids)):
        first, *rest = (word[chunk] for word in words)
        hashes = mix64(first)
        unresolved = np.flatnonzero(first <= shards)
        for word in rest:
            next_ids = word.take(unresolved)
            hashes[unresolved] = mix64(
                hashes.take(unresolved) + next_ids.astype(np.uint64)
            )
            unresolved = unresolved.compress(next_ids <= shards)
        shard_ids[chunk] = fast_mod(hashes, shards)
    return shard_ids


class TrainingSize(NamedTuple):
    """Size of the training corpus. Word counts exclude end tokens."""

    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """Total token count, including end tokens."""
        return self.words + self.documents


def _tokenise_documents(documents: DataFrame, is_training: Column, path: str) -> Blocks:
    """Tokenise documents into blocks, each with its distinct word ``hashes`` and ``words`` as indices into them."""

    def tokenise_batch(batch: pa.RecordBatch) -> Iterator[Arrays]:
        for chunk in text_slices_with_cleanup(batch["text"], BLOCK_TEXT_BYTES):
            rows = batch[chunk]
            words = split_words(pc.ascii_lower(rows["text"]))
            yield encode_doc_ids(rows["doc_id"]) | {
                "training": rows["training"].to_numpy(zero_copy_only=False),
                "n_words": words.per_text,
                "hashes": hash_strings(words.distinct).view(np.int64),
                "words": words.ids,
            }

    selected_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty(), is_training.eqNullSafe(True)
    )
    input_df = selected_df.toDF("doc_id", "text", "training")
    return Blocks.of(
        input_df,
        tokenise_batch,
        path,
        lambda block: [block["training"].sum(), len(block["hashes"])],
    )


def _build_vocabulary(texts: Blocks, path: str) -> tuple[KeyedTable, TrainingSize]:
    """Build a table of each training word's ``count`` and ``id``, keyed by ``hash``. Frequent words get smaller ids."""
    n_documents, n_hashes = texts.totals(2)
    shards = compute_num_shards(n_hashes)

    def count_words(block: Arrays) -> Arrays:
        training_words = block["words"][np.repeat(block["training"], block["n_words"])]
        counts = np.bincount(training_words, minlength=len(block["hashes"]))
        return take({"hash": block["hashes"], "count": counts}, counts > 0)

    def assign_ids(shard: Arrays) -> Arrays:
        rank = np.argsort(np.argsort(-shard["count"], kind="stable"))
        return shard | {
            "id": END
            + 1
            + rank * shards
            + (mix64(shard["hash"]) % shards).astype(np.int64)
        }

    words = KeyedTable.reduced(
        texts.map(count_words), ["hash"], shards, count=np.add
    ).map(assign_ids)
    vocabulary = words.store(
        path, lambda shard: [shard["count"].sum(), len(shard["count"])]
    )
    return vocabulary, TrainingSize(n_documents, *vocabulary.shards.totals(2))


def _encode(
    texts: Blocks, vocabulary: KeyedTable, size: TrainingSize, path: str
) -> Blocks:
    """Encode each token as an ``entry`` index into the block's word ``ids`` and their training ``counts``.

    Also computes each document's unigram score with add-0.5 smoothing.
    """
    smoothed_total = size.tokens + 0.5 * (
        size.distinct_words + (size.documents > 0) + 1
    )

    def encode_block(block: Arrays, matches: Arrays) -> Arrays:
        end_offsets = np.cumsum(block["n_words"])
        n_tokens = block["n_words"] + 1
        ids = np.append(matches["id"], END)
        counts = np.append(matches["count"], size.documents)
        groups = group_rows([ids])
        ids = ids[groups.representatives()]
        counts = counts[groups.representatives()]
        word_to_entry = groups.of_rows()
        entries = word_to_entry.take(
            np.insert(block["words"], end_offsets, len(word_to_entry) - 1)
        )
        scores = np.log10((counts + 0.5) / smoothed_total)
        return {name: block[name] for name in ("doc_id", "no_id", "training")} | {
            "n_tokens": n_tokens,
            "n_known": segment_sums((counts > 0).take(entries), n_tokens),
            "base_score": np.add.reduceat(
                scores.take(entries), np.cumsum(n_tokens) - n_tokens
            ),
            "entry": narrowed(entries),
            "ids": narrowed(ids),
            "counts": narrowed(counts),
        }

    with vocabulary.look_up(
        texts, lambda block: [block["hashes"]], {"id": int, "count": int}, encode_block
    ) as encoded:
        return encoded.store(path)


def _sliding_ngrams(tokens: np.ndarray, order: int) -> Keys:
    """Return the n-gram ending at each token. The last text's end token wraps around to precede the first text."""
    prefix = (
        tokens.take(np.arange(1 - order, 0), mode="wrap") if len(tokens) else tokens
    )
    wrapped = np.concatenate([prefix, tokens])
    return [wrapped[start : start + len(tokens)] for start in range(order)]


def _block_ngrams(block: Arrays, order: int) -> Keys:
    return _sliding_ngrams(block["ids"].take(block["entry"]), order)


def _training_tokens(block: Arrays) -> Arrays:
    training_entries = block["entry"][np.repeat(block["training"], block["n_tokens"])]
    return {"entry": training_entries, "ids": block["ids"], "counts": block["counts"]}


def _unigrams(block: Arrays) -> Arrays:
    counts = np.bincount(block["entry"], minlength=len(block["ids"]))
    return take({"word_1": block["ids"], "count": counts}, counts > 0)


def _count_ngrams(
    training_blocks: Blocks,
    order: int,
    lower_table: KeyedTable | None,
    shards: int,
    path: str,
) -> KeyedTable:
    """Compute each n-gram's ``count`` and, above order 1, its ``context_count`` and ``suffix_count``.

    For bigrams, those two counts are already in the blocks. For higher orders they are looked up in ``lower_table``.
    """

    def extract_ngrams(block: Arrays, matches: Arrays) -> Arrays:
        words = _block_ngrams(block, order)
        records = dict(zip(_key_names(order), words)) | {
            "count": np.ones(len(words[0]), np.int8)
        }
        records["context_count"], records["suffix_count"] = _sliding_ngrams(
            narrowed(matches["count"]), 2
        )
        same_doc_masks = [inner_word != END for inner_word in words[1:-1]]
        return (
            take(records, np.logical_and.reduce(same_doc_masks))
            if same_doc_masks
            else records
        )

    def aggregate_and_store(records: Blocks) -> KeyedTable:
        sums = KeyedTable.reduced(
            records, _key_names(order), shards, _partition_ngrams, count=np.add
        )
        return sums.map(
            lambda shard: shard | {"count": narrowed(shard["count"])}
        ).store(path, _counts_of_counts)

    if order == 1:
        return aggregate_and_store(training_blocks.map(_unigrams))
    if order == 2:
        return aggregate_and_store(
            training_blocks.map(
                lambda block: extract_ngrams(
                    block, {"count": block["counts"].take(block["entry"])}
                )
            )
        )
    with lower_table.look_up(
        training_blocks,
        partial(_block_ngrams, order=order - 1),
        {"count": int},
        extract_ngrams,
    ) as ngrams:
        return aggregate_and_store(ngrams)


def _with_backoff_weights(
    contexts: KeyedTable, successors: KeyedTable, discounts: list[list[int]]
) -> KeyedTable:
    """Add ``backoff``, the log10 of ``alpha``, to the n-grams that are the contexts of ``successors``.

    ``alpha(h)`` is the fraction of ``c(h)`` removed by discounting, divided by the probability that the
    lower-order context assigns to words never seen after ``h``.
    """
    keys, (lower_discounts, successor_discounts) = (
        contexts.keys,
        discounts[len(contexts.keys) - 1 :],
    )

    def compute_masses(shard: Arrays) -> Arrays:
        freed = _lookup_discounts(shard["count"], successor_discounts)
        covered = _apply_discounts(shard["suffix_count"], lower_discounts)
        return {key: shard[key] for key in keys} | {"freed": freed, "covered": covered}

    def add_backoff(shard: Arrays, sums: Arrays | None) -> Arrays:
        backoff = np.zeros(len(shard["count"]))
        if sums is not None:
            # Rows align because both sides are sorted by key and every n-gram has successors unless it ends a text.
            has_successors = (shard[keys[-1]] != END) | (len(keys) == 1)
            context_mass = _to_fixed_point(shard["count"][has_successors])
            lower_mass = _to_fixed_point(shard["suffix_count"][has_successors])
            backoff[has_successors] = np.log10(
                sums["freed"]
                / context_mass
                * lower_mass
                / (lower_mass - sums["covered"])
            )
        return {name: shard[name] for name in (*keys, "count", "context_count")} | {
            "backoff": backoff
        }

    records = successors.shards.map(compute_masses)
    sums = KeyedTable.reduced(
        records,
        keys,
        contexts.shards.count,
        contexts.shard_of,
        freed=np.add,
        covered=np.add,
    )
    return replace(contexts, shards=contexts.shards.combine(sums.shards, add_backoff))


def _init_scoring_state(block: Arrays) -> Arrays:
    tokens = block["ids"].take(block["entry"])
    doc_columns = {
        name: values
        for name, values in block.items()
        if name not in ("entry", "ids", "counts")
    }
    return doc_columns | {
        "tokens": tokens,
        "pending": np.arange(len(tokens)),
        "score": np.zeros(len(block["n_tokens"])),
    }


@dataclass(frozen=True)
class _BackoffLevel:
    """One backoff step, applied to a block's ``pending`` tokens (those not matched at any higher order)."""

    order: int
    is_top: bool
    discounts: Sequence[int]
    unknown_score: float

    def keys(self, block: Arrays) -> Keys:
        """Return lookup keys: the n-grams ending at each pending token and, below the top order, just before it."""
        if self.is_top:
            return _sliding_ngrams(block["tokens"], self.order)
        end_positions = np.concatenate([block["pending"], block["pending"] - 1])
        return [
            block["tokens"].take(end_positions - offset, mode="wrap")
            for offset in reversed(range(self.order))
        ]

    def settle(self, block: Arrays, matches: Arrays) -> Arrays:
        """Apply the backoff weight to each pending token, and score those whose n-gram was seen in training."""
        pending = block["pending"]
        ngram_stats = take(matches, slice(len(pending)))
        log_probs = (
            np.zeros(len(pending))
            if self.is_top
            else matches["backoff"][len(pending) :]
        )
        seen = ngram_stats["count"] > 0
        probs = _apply_discounts(
            ngram_stats["count"][seen], self.discounts
        ) / _to_fixed_point(ngram_stats["context_count"][seen])
        log_probs[seen] += np.log10(probs, out=probs)
        if self.order == 1:
            log_probs[~seen] += self.unknown_score
        doc_indices = np.repeat(np.arange(len(block["n_tokens"])), block["n_tokens"])[
            pending
        ]
        score = block["score"] + np.bincount(
            doc_indices, log_probs, len(block["score"])
        )
        # Zero out tokens that no lower order reads, which makes the stored block much smaller.
        tokens = np.zeros_like(block["tokens"])
        pending = pending[~seen]
        for offset in range(self.order):
            tokens.put(
                pending - offset,
                block["tokens"].take(pending - offset, mode="wrap"),
                mode="wrap",
            )
        return block | {"score": score, "pending": pending, "tokens": tokens}


def _score_rows(_: int, block: Arrays, train_tokens: int) -> list[pa.RecordBatch]:
    columns = {
        "doc_id": decode_doc_ids(block),
        "held_out": ~block["training"],
        "n_tokens": block["n_tokens"],
        "n_known": block["n_known"],
        "train_tokens": np.full(len(block["score"]), train_tokens),
        "base_score": block["base_score"],
        "score": block["score"],
        "perplexity": 10 ** (-block["score"] / block["n_tokens"]),
    }
    return [pa.record_batch(columns)]


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: a vocabulary and one n-gram table per order on shared storage, plus metadata."""

    vocabulary: KeyedTable
    tables: list[KeyedTable]
    size: TrainingSize
    discounts: list[list[int]]
    unknown_score: float

    @classmethod
    def fit(cls, documents: DataFrame, model_dir: str, order: int = 3) -> "KatzModel":
        """Train on all ``documents`` and save the model to ``model_dir``, which must not already exist."""
        with own_folder(documents.sparkSession, "katz") as temp_dir:
            return _fit(documents, lit(True), order, model_dir, f"{temp_dir}/tokens")[0]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load the model that :meth:`fit` saved to ``model_dir``."""
        metadata = json.loads(spark.read.text(f"{model_dir}/model.json").first().value)
        tables = [
            KeyedTable(
                Blocks.read(spark, _table_path(model_dir, order), shards),
                _key_names(order),
                _partition_ngrams,
            )
            for order, shards in enumerate(metadata["shards"], 1)
        ]
        vocabulary = KeyedTable(
            Blocks.read(
                spark, f"{model_dir}/vocabulary", metadata["vocabulary_shards"]
            ),
            ["hash"],
        )
        return cls(
            vocabulary,
            tables,
            TrainingSize(*metadata["size"]),
            metadata["discounts"],
            metadata["unknown_score"],
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents, marking all of them as held out. The output schema matches :func:`katz_scores`."""
        with own_folder(documents.sparkSession, "katz") as temp_dir:
            texts = _tokenise_documents(documents, lit(False), f"{temp_dir}/words")
            return self._score(
                _encode(texts, self.vocabulary, self.size, f"{temp_dir}/tokens"),
                temp_dir,
            )

    def _score(self, encoded: Blocks, temp_dir: str) -> DataFrame:
        state = encoded.map(_init_scoring_state)
        for order in range(len(self.tables), 0, -1):
            level = _BackoffLevel(
                order,
                order == len(self.tables),
                self.discounts[order - 1],
                self.unknown_score,
            )
            fields = {"count": int, "context_count": int} | (
                {} if level.is_top else {"backoff": float}
            )
            n_passes = _TOP_ORDER_PASSES if level.is_top else 1
            with self.tables[order - 1].look_up(
                state, level.keys, fields, level.settle, n_passes
            ) as scored:
                state = scored.store(f"{temp_dir}/after-order-{order}")
        return materialize(
            state.to_frame(
                partial(_score_rows, train_tokens=self.size.tokens), _SCORES_SCHEMA
            )
        )


def _table_path(base_dir: str, order: int) -> str:
    return f"{base_dir}/ngrams/order={order}"


def _fit(
    documents: DataFrame,
    is_training: Column,
    order: int,
    model_dir: str,
    tokens_path: str,
) -> tuple[KatzModel, Blocks]:
    """Train on the documents matching ``is_training``; return the model and all documents encoded as its tokens."""
    if order < 1:
        raise ValueError("the order of a model is 1 or more")
    spark = documents.sparkSession
    with own_folder(spark, "katz-words") as temp_dir:
        texts = _tokenise_documents(documents, is_training, f"{temp_dir}/words")
        vocabulary, size = _build_vocabulary(texts, f"{model_dir}/vocabulary")
        encoded = _encode(texts, vocabulary, size, tokens_path)

    shards = [vocabulary.shards.count] + [compute_num_shards(size.tokens)] * (order - 1)
    discounts = []
    counts_of_counts = []
    lower_table = None
    with own_folder(spark, "katz-counts") as temp_dir:
        for n in range(1, order + 1):
            path = _table_path(model_dir if 1 < n == order else temp_dir, n)
            counts = _count_ngrams(
                encoded.map(_training_tokens), n, lower_table, shards[n - 1], path
            )
            counts_of_counts.append(counts.shards.totals(MAX_DISCOUNTED + 3))
            discounts.append(good_turing_discounts(counts_of_counts[-1]))
            if lower_table is None:
                counts = counts.map(partial(_with_empty_context, tokens=size.tokens))
            else:
                _with_backoff_weights(lower_table, counts, discounts).store(
                    _table_path(model_dir, n - 1)
                )
            lower_table = counts
        if order == 1:
            lower_table.store(_table_path(model_dir, 1))

    reserved_mass = int(
        np.dot(
            counts_of_counts[0],
            _lookup_discounts(np.arange(MAX_DISCOUNTED + 3), discounts[0]),
        )
    )
    unknown_score = (
        math.log10(reserved_mass / (size.tokens * FIXED_POINT_SCALE))
        if size.tokens
        else 0.0
    )
    metadata = {
        "size": size,
        "discounts": discounts,
        "unknown_score": unknown_score,
        "shards": shards,
    }
    write_text(
        spark,
        f"{model_dir}/model.json",
        json.dumps(metadata | {"vocabulary_shards": vocabulary.shards.count}),
    )
    return KatzModel.load(spark, model_dir), encoded


def _with_empty_context(unigrams: Arrays, tokens: int) -> Arrays:
    """Add unigram context and suffix counts. Context and suffix are empty, so both counts equal the token total."""
    total_counts = np.full(len(unigrams["count"]), tokens)
    return unigrams | {"context_count": total_counts, "suffix_count": total_counts}


def katz_scores(documents: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train a model on the documents where ``is_training`` is true, then score all documents with it.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability), ``perplexity`` and ``base_score`` (a unigram baseline
    with add-0.5 smoothing). Duplicate rows are counted and scored once per occurrence. An empty text consists
    of the end token only. With no training documents, every score is 0.
    """
    spark = documents.sparkSession
    with own_folder(spark, "katz") as temp_dir:
        model, encoded = _fit(
            documents, is_training, order, f"{temp_dir}/model", f"{temp_dir}/tokens"
        )
        return model._score(encoded, temp_dir)
