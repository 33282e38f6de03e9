"""Tests for SimHash fingerprints, the covering code and near-duplicate classes against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetlens.llm import queries, simhash
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.covering_code import CoveringCode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(word):
    return (word + 2**63) % 2**64 - 2**63


def brute_force(rows):
    """Return each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(list(components), 2):
        if (left ^ right).bit_count() <= 2:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return in_order(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


@pytest.mark.parametrize("threshold", [0, 1, 2, 3])
def test_fingerprint_probes_exactly_the_buckets_of_its_neighbours(threshold):
    code = CoveringCode(threshold)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(threshold + 1)
        for bits in combinations(range(64), count)
    ]
    fingerprints = np.array(
        [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(12))],
        np.uint64,
    )
    row_indices, anchors = code.anchors_near(fingerprints)
    for index, fp in enumerate(fingerprints):
        assert sorted(anchors[row_indices == index]) == sorted(
            set(code.homes(fp ^ np.array(flip_masks, np.uint64)))
        )
    assert np.bitwise_count(anchors ^ fingerprints[row_indices]).max() <= 8 + threshold


def test_finds_each_similar_pair_exactly_once(spark):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    fingerprints = [
        centre ^ 1 << rng.randrange(64) ^ rng.getrandbits(1) << rng.randrange(64)
        for centre in centres * 30
    ]
    pairs_df = simhash.find_similar_fingerprint_pairs(
        table(spark, [(signed(fp),) for fp in fingerprints], "fingerprint bigint")
    )
    expected_pairs = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    assert sorted(map(sorted, pairs_df.collect())) == sorted(
        sorted(map(signed, pair)) for pair in expected_pairs
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sliding_windows = [generate_text(rng, 1500, 5000).split()]
    for _ in range(25):
        sliding_windows.append(
            [*sliding_windows[-1][4:], *generate_text(rng, 4, 5000).split()]
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, sliding_windows),
        *["the same text again"] * 40,
    ]
    texts += ["one TWO", "One two", generate_text(rng, 40_000)]
    return [
        *enumerate(texts, -5),
        (None, "ONE"),
        (None, "nobody names this one"),
        *[(900, "a repeated row")] * 2,
    ]


def test_classes_match_reference_on_edge_cases_and_transitive_duplicates(spark, corpus):
    classes_df = simhash.near_duplicate_classes(
        with_conflicting_columns(
            documents(spark, corpus), "fingerprint", "claim", "anchor"
        )
    )
    expected = brute_force(corpus)
    assert collect_sorted_rows(classes_df, "*") == in_order(
        (doc_id, signed(fp), canonical_id) for doc_id, fp, canonical_id in expected
    )
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


def test_dedup_keeps_one_document_per_class(spark, corpus):
    docs_df = with_conflicting_columns(
        documents(spark, corpus), "digest", "digest_place", "leader"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "digest") == in_order(
        {(canonical_id, "mine") for *_, canonical_id in brute_force(corpus)}
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, small_tables):
    expected = brute_force(
        collect_sorted_rows(
            read_corpus(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    actual = collect_sorted_rows(queries.simhash_classes(spark, small_tables), "*")
    assert actual == [
        (doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected
    ]
