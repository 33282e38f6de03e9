"""Tests for the backtracking BPE encoder, using tiktoken as the reference."""

import base64
import hashlib
import random
from itertools import combinations, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import bpe, queries
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.vocabularies import (
    BYTE_BPE_FILE,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    physical_plan,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def encoders(path):
    return make_encoders(parse_ranks(read_vocabulary(path)))


def make_encoders(ranks, pattern=SPLIT_PATTERN):
    encoder = bpe.BacktrackingEncoder(ranks, pattern)
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        lambda text: encoder.encode(pa.array([text.encode()]))[0].as_py(),
        reference.encode_ordinary,
    )


def in_two_steps(frame, path):
    return bpe.decode_tokens(bpe.encode_texts(frame, path), path)


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("abe 's\n.1é日\x1c\x85 "))
def test_matches_tiktoken_on_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "=-", " ", "0123456789", "etaoinshr", "日本語"]
)
def test_matches_tiktoken_on_very_long_piece(encoders, alphabet):
    encode, reference_encode = encoders
    text = "".join(random.Random(1).choices(alphabet, k=20_001))
    assert encode(text) == reference_encode(text)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=40),
)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    encode, reference_encode = make_encoders(
        {token: rank for rank, token in enumerate(vocabulary)}
    )
    assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(?s).{1,3}"])
def test_pre_splitting_preserves_piece_boundaries(pattern):
    spaces = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("sZé1'.[ \n\u2003—", repeat=size)
    ]
    texts += [
        f"a{first}{second}{first}b"
        for space in spaces
        for first, second in ((" ", space), (space, " "))
    ]
    # Every possible piece has its own token, so the token IDs reveal the piece boundaries.
    pieces = {
        text[start:end].encode()
        for text in texts
        for start, end in combinations(range(len(text) + 1), 2)
    }
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(pieces | {bytes([byte]) for byte in range(256)})
        )
    }
    actual = (
        bpe.BacktrackingEncoder(ranks, pattern)
        .encode(pa.array(texts).cast(pa.binary()))
        .to_pylist()
    )
    assert actual == [
        [ranks[piece.encode()] for piece in regex.findall(pattern, text)]
        for text in texts
    ]


@pytest.mark.parametrize("round_trip", [bpe.encode_and_decode, in_two_steps])
def test_edge_cases_round_trip_with_single_encode_and_no_shuffle(
    spark, path, encoders, round_trip
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "long " * 100_000), (3, "one")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "token_ids", "DECODED", "other"
    )
    result_df = round_trip(docs_df, path)
    expected = [
        (doc_id, encoders[1](text or ""), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "token_ids", "decoded", "other"
    ) == in_order(expected)
    assert "Exchange" not in physical_plan(result_df)
    assert physical_plan(result_df).count("bpe_encode") == 1
    assert round_trip(documents(spark, []), path).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(spark, path):
    tokens_df = table(
        spark,
        enumerate([None, [64, None], [-1], [10**6], [], [64, 65]]),
        "row int, token_ids array<int>",
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            bpe.decode_tokens(tokens_df, path), "row", "decoded"
        )
    ] == [*[None] * 4, b"", b"ab"]


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(documents(spark, []), str(tmp_path / "ranks"))


def test_query_matches_reference_on_sample_corpus(spark, small_tables, encoders):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, small_tables, "documents"), "doc_id", "text"
    ):
        token_ids = encoders[1](text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, small_tables), "*")
        == expected
    )
