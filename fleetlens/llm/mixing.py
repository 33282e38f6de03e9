"""Weighted source mixing that keeps every contiguous range of the output close to the target proportions.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count; an oversampled
source is reshuffled for every epoch. The mix is a sequence of slots. Each slot is assigned a source by mapping a
van der Corput point through the sources' cumulative shares, and a source's n-th slot receives its n-th block.

No source is ever sorted in a single task: offsets are prefix sums over buckets, and ranks have a closed form. Only
one row per source is collected to the driver, subject to a limit on the number of sources.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import lengths_to_offsets
from fleetlens.llm.corpus import (
    row_digest,
    unique_column_name,
    text_or_empty,
    deduplicate_rows,
)
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize

register_module_by_value(__name__)

MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACED_WORD_PATTERN = rf"[\x20\x09-\x0D]*+{_WORD_PATTERN}"

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(Fraction(weights[source]) for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        targets[source] = min(
            total * weight / remaining_weight, Fraction(max_epochs) * sizes[source]
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def _count_earlier_points_below(
    steps: np.ndarray, points: np.ndarray, bound: np.ndarray | int, bits: int
) -> np.ndarray:
    """For each step of the van der Corput sequence, count the earlier steps whose point is below ``bound``.

    Each set bit of a step corresponds to a range of earlier steps whose points are evenly spaced.
    """
    count = np.zeros_like(steps)
    for bit in range(bits):
        spacing = 1 << (bits - bit)
        first_point = points % (spacing // 2)
        count += (steps >> bit & 1) * ((bound - first_point + spacing - 1) // spacing)
    return count


def build_source_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and a ``block``, which is its rank among that source's slots.

    Source n gets exactly ``quotas[n]`` slots, because the first 2^k van der Corput points, scaled by 2^k,
    are a permutation of the integers below 2^k. Points beyond the last source are skipped.
    """
    bounds = lengths_to_offsets(np.asarray(quotas, np.int64))
    num_slots = int(bounds[-1])
    bits = max(num_slots - 1, 0).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["id"].to_numpy()
            points = sum(
                ((steps >> bit & 1) << (bits - 1 - bit) for bit in range(bits)),
                np.zeros_like(steps),
            )
            steps, points = steps[points < num_slots], points[points < num_slots]
            source = np.searchsorted(bounds, points, "right") - 1
            count_below = partial(_count_earlier_points_below, steps, points, bits=bits)
            rank = count_below(bounds[source + 1]) - count_below(bounds[source])
            yield pa.record_batch(
                {"slot": count_below(num_slots), "source_number": source, "block": rank}
            )

    return spark.range(1 << bits).mapInArrow(
        assign_slots, "slot bigint, source_number bigint, block bigint"
    )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that references documents without storing their text.

    ``pieces`` is the input for a data loader. Each row places ``n_words`` words of document ``doc_id``,
    starting at ``first_word``, at ``slot_offset`` in ``slot``. Only a source's last block may be partial.
    """

    sized: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

        ``target`` is the source-level target. ``taken`` counts the document's words in the mix, including repeats.
        """
        words_taken = self.pieces.groupBy("serial").agg(F.sum("n_words").alias("taken"))
        usage_df = (
            _join_source_plan(self.sized, self.sources)
            .join(words_taken, "serial", "left")
            .fillna(0, "taken")
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the planned ``documents`` in mix order, with one row for each epoch that samples them.

        The document that reaches its source's target is truncated there, and ``n_chars`` is updated if present.
        """
        digest_col = unique_column_name(documents, "digest")
        usage_col = unique_column_name(documents, "use")
        first_position = F.min(struct("slot", "slot_offset")).alias("place")
        epoch_usage = (
            self.pieces.groupBy("serial", "epoch")
            .agg(first_position, F.sum("n_words").alias("n_words"))
            .join(self.sized, "serial")
            .select(
                col("digest").alias(digest_col),
                struct("place", "n_words", "size").alias(usage_col),
            )
        )
        # The plan already accounts for duplicate rows, so deduplicate before joining to avoid fan-out.
        mixed = deduplicate_rows(documents, digest_col).join(epoch_usage, digest_col)
        is_truncated = col(usage_col)["n_words"] < col(usage_col)["size"]
        words = regexp_extract_all("text", lit(rf"\G{_SPACED_WORD_PATTERN}"), 0)
        truncated_text = array_join(
            F.slice(words, 1, col(usage_col)["n_words"].cast("int")), ""
        )
        mixed = mixed.withColumn(
            "text", when(is_truncated, truncated_text).otherwise(col("text"))
        )
        if "n_chars" in documents.columns:
            mixed = mixed.withColumn(
                "n_chars", when(is_truncated, length("text")).otherwise(col("n_chars"))
            )
        return mixed.orderBy(col(usage_col)["place"]).drop(digest_col, usage_col)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``documents``, which need ``doc_id``, ``text`` and ``source``.

    ``weights`` is either a mapping from source to weight (missing sources get zero) or a function that returns
    the weights for a list of sources sorted by code point. Null is treated as a regular source and sorts last.
    Each source contributes its target, rounded down to whole words. Documents with no words are never sampled.
    Duplicate rows and rows that share an id count as separate documents. The mix depends only on the rows and seed.
    """
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            row_digest(documents).alias("digest"),
            xxhash64("doc_id", "text", lit(seed)).alias("lot"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    plan = _plan_sources(doc_sizes, weights, share, max_epochs)
    sources = documents.sparkSession.createDataFrame(plan)
    quotas = [-(-num_words // block_words) for num_words in plan["words"].to_pylist()]
    doc_offsets = _with_shuffled_offsets(
        _join_source_plan(doc_sizes, sources).filter("size > 0 AND words > 0")
    ).filter("start < words")
    pieces = (
        doc_offsets.withColumn("end", expr("least(start + size, words)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("from", expr(f"greatest(start, block * {block_words})"))
        .join(
            build_source_schedule(documents.sparkSession, quotas).hint("merge"),
            ["source_number", "block"],
        )
        .selectExpr(
            "slot",
            f"`from` % {block_words} AS slot_offset",
            "doc_id",
            "`from` - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - `from` AS n_words",
            "source",
            "epoch",
            "serial",
        )
    )
    return MixPlan(doc_sizes, sources, materialize(pieces))


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> pa.Table:
    """Return each source's size, target, number of whole ``words`` to sample and number of shuffle ``buckets``."""
    source_stats = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[field] for row in source_stats] for field in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        sizes, source_weights, Fraction(share) * sum(sizes), max_epochs
    )
    return pa.table(
        {
            "source_name": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "words": pa.array(map(math.floor, targets), pa.int64()),
            "buckets": pa.array(map(math.isqrt, counts), pa.int64()),
        }
    )


def _join_source_plan(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    return doc_sizes.join(broadcast(sources), expr("source <=> source_name"))


def _with_shuffled_offsets(documents: DataFrame) -> DataFrame:
    """Explode each document to one row per ``epoch`` and add ``start``, its word offset in the shuffled source.

    A source with n documents is hashed into sqrt(n) buckets, so the prefix sums within a bucket and
    across buckets each process only about sqrt(n) rows.
    """
    bucket_keys = ["source_number", "epoch", "bucket"]
    bucketed = (
        documents.withColumn(
            "epoch", expr("explode(sequence(0L, (words - 1) div source_size))")
        )
        .withColumn("lot", xxhash64("lot", "epoch"))
        .withColumn("bucket", pmod("lot", "buckets"))
    )
    epoch_window = Window.partitionBy("source_number", "epoch").orderBy("bucket")
    totals = bucketed.groupBy(bucket_keys).agg(F.sum("size").alias("total"))
    bucket_starts = totals.select(
        *bucket_keys,
        (F.sum("total").over(epoch_window) - col("total")).alias("bucket_start"),
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy(bucket_keys).orderBy("lot", "digest", "serial")
    ) - col("size")
    start = expr("epoch * source_size + bucket_start") + offset_in_bucket
    return bucketed.join(bucket_starts, bucket_keys).withColumn("start", start)
