"""Linear-time byte-level BPE encoding, and decoding.

Merging pairs by rank is quadratic in the length of a piece. A local rule yields the same tokens: a token sequence
is the result of merging if and only if every adjacent pair is *compatible*, that is, merging their bytes alone
reproduces those two tokens. The encoder therefore tries the longest token at each position, found by an
Aho-Corasick automaton, and backtracks to shorter ones while adjacent tokens are incompatible. A position that has
failed once is never revisited, which makes the search linear.

Neither encoding nor decoding shuffles. Only the vocabulary is broadcast.
"""

import math
import weakref
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleetlens.llm.arrays import (
    MemoCache,
    WorkerSingleton,
    list_array,
    lengths_to_offsets,
    iter_map_slices,
    struct_array,
    segment_sums,
)
from fleetlens.llm.corpus import text_or_empty, expand_struct
from fleetlens.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` in ``data``, plus the default pattern's splits that two bytes suffice to detect.

    These are at a space followed by a visible character, and at an ASCII character that ends a run of letters.
    """
    is_visible = data > ord(" ")
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)


class BacktrackingEncoder:
    """BPE encoder for a table of merge ranks. Bytes are stored as Latin-1 because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._has_usual_pattern = pattern == SPLIT_PATTERN
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        # Bound methods would create a reference cycle, keeping the caches alive into the worker's next job.
        weak_self = weakref.proxy(self)
        self._compatible = MemoCache(
            partial(BacktrackingEncoder._survive_merging, weak_self)
        )
        self._pieces = MemoCache(partial(BacktrackingEncoder._encode_piece, weak_self))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode binary texts, which must not be null, as token ids.

        The texts are first split at guaranteed piece boundaries, so the pattern runs once per distinct segment.
        """
        data = b"".join(texts.to_pylist())
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        boundaries = (
            _find_safe_boundaries(np.frombuffer(data, np.uint8), offsets)
            if self._has_usual_pattern
            else offsets
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        split = self._split
        encode_piece = self._pieces.__getitem__
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            b"".join(map(encode_piece, split(segment.decode(errors="surrogateescape"))))
            for segment in distinct_segments
        ]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = list_array(np.frombuffer(b"".join(packed), np.int32), lengths).take(
            segments.indices
        )
        tokens_per_text = segment_sums(
            ids.value_lengths().to_numpy(),
            np.diff(np.searchsorted(boundaries, offsets)),
        )
        return list_array(ids.flatten(), tokens_per_text)

    def _encode_piece(self, piece: str) -> bytes:
        """Return the token ids of one pattern match, as packed 32-bit integers."""
        data = piece.encode(errors="surrogateescape").decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, data: str) -> list[str]:
        compatible = self._compatible
        next_shorter = self._next_shorter
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            end + 1 - len(token): token for end, token in self._automaton.iter(data)
        }
        tokens = [""]
        failed_positions = set()
        position = 0
        candidate = longest_match[0]
        while position < len(data):
            if candidate is None:
                failed_positions.add(position)
                last_token = tokens.pop()
                position = position - len(last_token)
                candidate = next_shorter[last_token]
            elif (
                position + len(candidate) in failed_positions
                or not compatible[tokens[-1], candidate]
            ):
                candidate = next_shorter[candidate]
            else:
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_match.get(position)
        return tokens[1:]

    def _longest_proper_prefix(self, token: str) -> str | None:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            None,
        )

    def _survive_merging(self, tokens: tuple[str, str]) -> bool:
        """Return whether merging the bytes of two tokens reproduces them. An empty token marks a piece's start."""
        get_rank, no_merge = self._ranks.get, math.inf
        parts = list("".join(tokens))
        ranks = [get_rank(left + right, no_merge) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=no_merge)) != no_merge:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == [token for token in tokens if token]


def _read_ranks(path: str) -> dict[bytes, int]:
    ranks = parse_ranks(read_vocabulary(path))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks a token for some byte"
        )
    return ranks


def _build_token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with null for unused ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode_token_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    decoded = pc.binary_join(
        list_array(token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def encode_texts(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, encoding each match of ``pattern`` independently.

    Special token strings are treated as ordinary text. A null or empty text has no tokens.
    """
    encoder = WorkerSingleton(
        documents.sparkSession, BacktrackingEncoder, _read_ranks(ranks_path), pattern
    )

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_map_slices(lambda texts: encoder.get().encode(texts), batches)

    return documents.withColumn("token_ids", bpe_encode(text_or_empty().cast("binary")))


def decode_tokens(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may contain incomplete UTF-8 characters.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    token_table = WorkerSingleton(
        rows.sparkSession, _build_token_table, _read_ranks(ranks_path)
    )

    # Not an iterator UDF: Spark chains UDFs of the same type, and would encode once for the ids and again for this.
    @arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return _decode_token_lists(id_lists, token_table.get())

    return rows.withColumn("decoded", bpe_decode("token_ids"))


def encode_and_decode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_tokens` to avoid sending the ids to a second Python worker."""
    spark = documents.sparkSession
    ranks = _read_ranks(ranks_path)
    encoder = WorkerSingleton(spark, BacktrackingEncoder, ranks, pattern)
    token_table = WorkerSingleton(spark, _build_token_table, ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.get().encode(texts)
        return struct_array(
            {"token_ids": ids, "decoded": _decode_token_lists(ids, token_table.get())}
        )

    @arrow_udf("token_ids array<int>, decoded binary")
    def bpe_encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_map_slices(round_trip, batches)

    return expand_struct(
        documents, bpe_encode_and_decode(text_or_empty().cast("binary"))
    )
