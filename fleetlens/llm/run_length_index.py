"""A run-length index for computing matching statistics within a collection of byte strings.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs of equal symbols. The index stores only those
runs and samples the suffix array at run boundaries (Gagie, Navarro and Prezza, 2020). Each index covers one batch
within a task; :mod:`fleetlens.llm.substring_dedup` routes candidate matches to the same index.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetlens.llm.arrays import lengths_to_offsets, run_starts
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

_COMPARE_BATCH_SIZE = 16


def _sort_with_indices(
    keys: np.ndarray, spare_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices, using a faster in-place sort if indices fit in ``spare_bits``."""
    index_bits = len(keys).bit_length()
    if index_bits > spare_bits:
        order = np.argsort(keys)
        return keys[order], order
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    return keys >> index_bits, keys & (2**index_bits - 1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    count = len(symbols)
    ranks = symbols.astype(np.int32)
    max_rank = int(symbols.max())
    prefix_length = 1
    sorted_ranks = np.zeros(count, np.int32)
    while True:
        rank_bits = max(max_rank, 1).bit_length()
        ranks_per_key = max(2, (63 - count.bit_length()) // rank_bits)
        keys = ranks.astype(np.int64)
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[: max(count - offset, 0)] |= ranks[offset:]
        keys, order = _sort_with_indices(keys, 63 - ranks_per_key * rank_bits)
        sorted_ranks[1:] = keys[1:] != keys[:-1]
        max_rank = int(np.cumsum(sorted_ranks, dtype=np.int32, out=sorted_ranks)[-1])
        if max_rank == count - 1:
            return order
        ranks[order], prefix_length = sorted_ranks, ranks_per_key * prefix_length


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffix positions."""
    windows = sliding_window_view(
        np.pad(symbols, (0, _COMPARE_BATCH_SIZE)), _COMPARE_BATCH_SIZE
    )
    lengths = np.zeros(len(left), np.int64)
    pending = np.flatnonzero(left != right)
    while len(pending):
        mismatches = (
            windows[left[pending] + lengths[pending]]
            != windows[right[pending] + lengths[pending]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[pending] += np.where(all_match, _COMPARE_BATCH_SIZE, first_mismatch)
        pending = pending[all_match]
    return lengths


class RunLengthIndex:
    """The run-length encoded BWT of the strings concatenated in ``data``.

    Each string is followed by a unique terminator, so matches never cross string boundaries. Positions include
    the terminators: string i starts at ``starts[i]``.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray) -> None:
        num_strings = len(lengths)
        self.lengths = lengths
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self.size = len(data) + num_strings
        shifted_bytes = data.astype(np.min_scalar_type(num_strings + 255)) + num_strings
        symbols = np.insert(shifted_bytes, np.cumsum(lengths), np.arange(num_strings))
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]

        self.run_heads = run_starts(bwt)
        self.run_symbols = bwt[self.run_heads]
        self.run_lengths = np.diff(self.run_heads, append=self.size)
        self.first_samples = suffix_array[self.run_heads]
        self.last_samples = suffix_array[self.run_heads + self.run_lengths - 1]

        # LF mapping: stepping back in the text maps each run to a contiguous range, with runs sorted by symbol.
        run_order = np.argsort(self.run_symbols, kind="stable")
        self._run_targets, previous_run = np.empty_like(self.run_heads), np.empty_like(
            self.run_heads
        )
        self._run_targets[run_order] = lengths_to_offsets(self.run_lengths[run_order])[
            :-1
        ]
        previous_run[run_order] = np.roll(run_order, 1)
        self._head_pointers = (self.last_samples[previous_run] - 1) % self.size
        self._head_lengths = _common_prefix_lengths(
            symbols, (self.first_samples - 1) % self.size, self._head_pointers
        )

        is_head = np.zeros(-(-self.size // 64) * 64, bool)
        is_head[self.run_heads] = True
        self._head_bits = np.packbits(is_head, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._head_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._heads_before[word_indices] + np.bitwise_count(prefix_bits) - 1

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        All strings are traversed backwards in one vectorized pass. Within a run, the match is preceded
        by the same symbol, so it extends by one. At a run head, the match resets to the suffix array
        sample at the end of the nearest run with that symbol.
        """
        all_pointers = np.zeros(self.size, np.int64)
        all_lengths = np.zeros(self.size, np.int64)
        # Terminators occupy the first rows, in string order. Sort those rows by descending string length.
        rows = np.argsort(-self.lengths)
        positions = (self.starts + self.lengths)[rows]
        pointers = self.starts[rows] - 1
        lengths = np.zeros_like(rows)
        active_counts = len(rows) - np.cumsum(np.bincount(self.lengths))[:-1]
        for num_active in active_counts.tolist():
            runs = self._runs_of(rows[:num_active])
            offset_in_run = rows[:num_active] - self.run_heads[runs]
            pointers = np.where(
                offset_in_run, pointers[:num_active] - 1, self._head_pointers[runs]
            )
            lengths = np.where(
                offset_in_run, lengths[:num_active] + 1, self._head_lengths[runs]
            )
            rows = self._run_targets[runs] + offset_in_run
            positions = positions[:num_active] - 1
            all_pointers[positions], all_lengths[positions] = pointers, lengths
        return all_pointers, all_lengths

    def repeats(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose substring of ``length`` bytes also starts at an earlier position."""
        pointers, lengths = self.matching_statistics()
        matched = np.flatnonzero(lengths >= length)
        # Long matches link all occurrences of a substring into a chain, whose root identifies the group.
        roots, pending = np.arange(self.size), matched
        roots[matched] = pointers[matched]
        while len(pending := pending[lengths[roots[pending]] >= length]):
            roots[pending] = roots[roots[pending]]
        first_occurrence = np.arange(self.size)
        matched_roots = roots[matched]
        np.minimum.at(first_occurrence, matched_roots, matched)
        is_repeat = np.zeros(self.size, bool)
        is_repeat[matched] = is_repeat[matched_roots] = True
        is_repeat[first_occurrence[matched_roots]] = False
        return is_repeat
