"""Tests for the run-length index and substring deduplication against a brute-force reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import queries
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.run_length_index import RunLengthIndex, build_suffix_array
from fleetlens.llm.substring_dedup import remove_repeated_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

STRINGS = st.lists(
    st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=8
)


def make_index(strings):
    return RunLengthIndex(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([len(string) for string in strings]),
    )


def brute_force(rows, length):
    """Deduplicate substrings and return each row's ID, original byte count, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return in_order(results)


def collect_dedup_results(result_df):
    return in_order(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(STRINGS)
def test_matching_statistics_point_to_lexicographic_predecessor(strings):
    symbols = [
        symbol
        for index, string in enumerate(strings)
        for symbol in (*(byte + 9 for byte in string), index)
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    pointers, lengths = make_index(strings).matching_statistics()
    for predecessor, position in zip(
        suffix_array[len(strings) - 1 :], suffix_array[len(strings) :]
    ):
        assert pointers[position] == predecessor
        assert lengths[position] == len(
            os.path.commonprefix([symbols[predecessor:], symbols[position:]])
        )


def test_duplicate_texts_add_few_runs():
    text = generate_text(random.Random(0), 300).encode()
    assert (
        len(make_index([text] * 50).run_heads) <= len(make_index([text]).run_heads) + 50
    )


def test_suffix_array_handles_input_too_large_for_single_sort_key():
    symbols = np.append(
        np.random.default_rng(0).integers(1, 256, 2**21 + 5), 0
    ).astype(np.uint8)
    suffix_array = build_suffix_array(symbols)
    data = symbols.tobytes()
    prefixes = [data[start : start + 12] for start in suffix_array[::997]]
    assert prefixes == sorted(prefixes) and np.bincount(suffix_array).max() == 1


@pytest.mark.parametrize(("length", "part_size"), [(100, None), (20, 8), (1, None)])
def test_dedup_matches_reference_on_edge_cases_and_repetitive_texts(
    spark, length, part_size
):
    rng = random.Random(length)
    boilerplate = generate_text(rng, 60)
    original = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 20)} {boilerplate} {generate_text(rng, 20)}"
            for _ in range(30)
        ),
        *(
            original,
            original,
            original[:700] + "é" + original[700:],
            original[:99],
            original[50:150],
        ),
        *("a" * 101, "xy" * 400, "日本語" * 90, original[300:360], original[360:420]),
        generate_text(rng, 12_000) + original,
    ]
    rows = list(zip(rng.sample(range(-20, 200), len(texts)), texts))
    rows += [(None, original), (500, boilerplate[::-1]), (500, boilerplate[::-1])]
    result_df = remove_repeated_strings(
        with_conflicting_columns(documents(spark, rows), "block", "key", "kept"),
        length,
        part_size,
    )
    assert collect_dedup_results(result_df) == brute_force(rows, length)


def test_empty_input(spark):
    assert collect_dedup_results(remove_repeated_strings(documents(spark, []))) == []


def test_query_matches_reference_on_sample_corpus(spark, small_tables):
    rows = collect_sorted_rows(
        read_corpus(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduped_bytes in brute_force(rows, 100)
    ]
    assert (
        collect_sorted_rows(queries.repeated_strings(spark, small_tables), "*")
        == expected
    )
    assert any(row[2] for row in expected)
