"""Skew-resistant exact deduplication that avoids shuffling very common texts.

Partitioning by digest sends all duplicates of a text to one task. To avoid that skew, heavy hitters are detected
first with bounded-size Misra-Gries summaries. A second pass counts them exactly and selects the row to keep for
each. That result is broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled,
and none of them accounts for more than ``1 / (counters + 1)`` of the rows.

Texts are compared by SHA-256, with null treated as empty. The duplicate with the largest ``doc_id`` is kept, and
null ids rank lowest. If several rows share that id, exactly one of them is kept.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from fleetlens.llm.corpus import row_digest, unique_column_name, text_or_empty
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize

register_module_by_value(__name__)

NUM_COUNTERS = 4096

_SUMMARY_SCHEMA = pa.schema([("digest", pa.binary()), ("weight", pa.int64())])


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise a stream of ``digest`` values in at most ``counters`` rows of ``digest`` and ``weight``.

    Each batch is merged into the summary, then all weights are decremented until the summary fits. A
    weight never exceeds the true count, and underestimates it by at most ``rows / (counters + 1)``.
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        combined = pa.concat_tables([summary, incoming])
        totals = combined.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], schema=_SUMMARY_SCHEMA).filter(
            pc.field("weight") > 0
        )
    return iter(summary.to_batches())


def find_heavy_hitters(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return the ``digest``, exact ``group_size`` and maximum ``claim`` (as ``winner``) of each heavy hitter.

    A heavy hitter is a duplicated digest that accounts for more than ``1 / (counters + 1)`` of the rows.
    The result is materialized and has at most ``counters`` rows.
    """
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, weight bigint"
    )
    # Merging summaries by summing their weights and keeping the top entries preserves the error bound.
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.max("claim").alias("winner"))
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _materialize_digests(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``digest`` and ``claim``, a sort key of its id and a unique tie-breaker."""
    sort_key = struct(
        col("doc_id").alias("doc_id"), monotonically_increasing_id().alias("serial")
    )
    return materialize(
        documents.select(_text_digest().alias("digest"), sort_key.alias("claim"))
    )


def mark_exact_duplicates(
    documents: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the row retained for this text. Texts are read once and never shuffled.
    """
    digests = _materialize_digests(documents)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    skewed_rows = digests.join(heavy_hitters, "digest")
    remaining_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.max("claim").over(digest_window),
        }
    )
    return skewed_rows.unionByName(remaining_rows).selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim.serial = winner.serial AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return one document per distinct text, preserving all columns."""
    digest_col, keep_id_col, rank_col = (
        unique_column_name(documents, name) for name in ("digest", "keep_id", "place")
    )
    heavy_hitters = find_heavy_hitters(
        _materialize_digests(documents), counters
    ).select("digest", "winner.doc_id")
    candidates = (
        documents.withColumn(digest_col, _text_digest())
        .join(
            broadcast(heavy_hitters.toDF(digest_col, keep_id_col)), digest_col, "left"
        )
        .filter(col(keep_id_col).isNull() | (col(keep_id_col) == col("doc_id")))
    )
    rank_window = Window.partitionBy(digest_col).orderBy(
        desc_nulls_last("doc_id"), row_digest(documents)
    )
    ranked = candidates.withColumn(rank_col, row_number().over(rank_window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, keep_id_col, rank_col)
