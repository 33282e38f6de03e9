"""Near-duplicate detection using SimHash and the anchor-point join of Afrati et al. (2012).

Each distinct fingerprint is assigned a home anchor in a covering code and replicated to the anchors within the
covering radius plus the distance threshold. Two fingerprints within the threshold are therefore colocated at either
one's home anchor, so joining replicas to home assignments on the anchor finds every pair. Each pair only needs to
be found once, so a fingerprint is only replicated to anchors greater than or equal to its own.

Fingerprints are deduplicated first, which bounds each one's edge count by the size of its Hamming ball
(2,080 for two bits) regardless of the number of duplicates. Skewed anchors and groups are salted.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from fleetlens.llm.arrays import WorkerSingleton
from fleetlens.llm.corpus import (
    row_digest,
    unique_column_name,
    text_or_empty,
    deduplicate_rows,
)
from fleetlens.llm.covering_code import CoveringCode
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import salted_join
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of ``text``: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, and every occurrence counts. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has a fingerprint of zero.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text_or_empty().cast("binary"))


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once, as ``source`` and ``target``."""
    if not 0 <= max_distance <= 4:
        raise ValueError("beyond 4 bits a fingerprint would visit too many anchors")
    covering_code = WorkerSingleton(
        fingerprints.sparkSession, CoveringCode, max_distance
    )

    @arrow_udf("bigint")
    def find_home_anchors(values: pa.Array) -> pa.Array:
        return pa.array(
            covering_code.get().homes(values.to_numpy().view(np.uint64)).view(np.int64)
        )

    def replicate_to_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                values, home_anchors = (
                    batch[name][start : start + 1024].to_numpy()
                    for name in ("target", "anchor")
                )
                indices, anchors = covering_code.get().anchors_near(
                    values.view(np.uint64)
                )
                anchors = anchors.view(np.int64)
                home_anchors = home_anchors[indices]
                replicas = pa.record_batch(
                    {
                        "anchor": anchors,
                        "source": values[indices],
                        "at_home": anchors == home_anchors,
                    }
                )
                yield replicas.filter(anchors >= home_anchors)

    distinct_fingerprints = fingerprints.select(
        col("fingerprint").alias("target")
    ).distinct()
    home_assignments = materialize(
        distinct_fingerprints.withColumn("anchor", find_home_anchors("target"))
    )
    # Replication grows the data about 100x, so repartition before the fan-out.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = home_assignments.repartition(num_partitions, "target")
    replicated = repartitioned.mapInArrow(
        replicate_to_anchors, "anchor bigint, source bigint, at_home boolean"
    )
    candidates = salted_join(
        replicated, home_assignments, ["anchor"], spread_like=home_assignments
    )
    matches = candidates.filter(
        f"bit_count(source ^ target) <= {max_distance} AND (source < target OR NOT at_home)"
    )
    return matches.select("source", "target")


def _with_cluster_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, *tie_breakers: Column
) -> DataFrame:
    """Return each document's ``fingerprint``, its sort key (``claim``) and its cluster's minimum key (``leader``)."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), col("doc_id").alias("doc_id"), *tie_breakers
    )
    fingerprints = materialize(
        documents.select(
            simhash(shingle_words).alias("fingerprint"), sort_key.alias("claim")
        )
    )
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("claim").alias("claim"))
    )
    components = connected_components(
        find_similar_fingerprint_pairs(deduplicated, max_distance)
    ).toDF("fingerprint", "component")
    clusters = materialize(
        deduplicated.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    representatives = clusters.groupBy("component").agg(F.min("claim").alias("leader"))
    representative_lookup = salted_join(
        clusters.drop("claim"), representatives, ["component"]
    ).drop("component")
    return salted_join(fingerprints, representative_lookup, ["fingerprint"])


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, its signed ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over edges with a Hamming distance of at most ``max_distance``,
    and is null only if every id in the cluster is null. Texts with no words are clustered like any others.
    The text column is never shuffled.
    """
    clustered = _with_cluster_representatives(documents, shingle_words, max_distance)
    return clustered.selectExpr(
        "claim.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Ties are broken by row digest."""
    digest_col = unique_column_name(documents, "digest")
    clustered = _with_cluster_representatives(
        documents, shingle_words, max_distance, row_digest(documents).alias("digest")
    )
    retained_digests = (
        clustered.filter("claim = leader")
        .select(col("leader.digest").alias(digest_col))
        .distinct()
    )
    return (
        deduplicate_rows(documents, digest_col)
        .join(retained_digests, digest_col, "left_semi")
        .drop(digest_col)
    )
