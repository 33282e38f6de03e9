"""A covering code over 64-bit words, whose codewords serve as anchors for finding near-duplicate fingerprints.

The code is the direct sum of four perfect codes, each on its own bit field. It has 2^36 codewords and a
covering radius of 8. Every word has a unique nearest codeword: the one that is within the radius in each field.
"""

from itertools import combinations

import numpy as np

from fleetlens.llm.arrays import lengths_to_offsets, concat_ranges
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

# Length, generator polynomial and covering radius: two binary Golay codes, a Hamming code and a repetition code.
PERFECT_CODES = (
    (23, 0b101011100011, 3),
    (23, 0b101011100011, 3),
    (15, 0b10011, 1),
    (3, 0b111, 1),
)


class _PerfectCode:
    """A perfect cyclic code, with the bit flips that map a word to a codeword, sorted by syndrome and then weight."""

    def __init__(
        self, shift: int, length: int, generator: int, radius: int, threshold: int
    ) -> None:
        self._shift = shift
        self._length = length
        self._generator = generator
        error_patterns = [
            bits
            for weight in range(radius + threshold + 1)
            for bits in combinations(range(length), weight)
        ]
        flips = np.array(
            [sum(1 << bit for bit in bits) << shift for bits in error_patterns],
            np.uint64,
        )
        excess = np.array([max(len(bits) - radius, 0) for bits in error_patterns])
        syndromes = self.syndromes(flips)
        order = np.argsort(syndromes, kind="stable")
        self.flips = flips[order]
        self.excess = excess[order]
        self.first_flip = lengths_to_offsets(np.bincount(syndromes))
        self.flips_within = np.array(
            [
                np.bincount(syndromes[excess <= budget])
                for budget in range(threshold + 1)
            ]
        )

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Compute each word's syndrome: its bit field, as a polynomial, modulo the generator."""
        remainders = (words >> self._shift & (2**self._length - 1)).astype(np.int64)
        degree = self._generator.bit_length() - 1
        for bit in range(self._length - 1, degree - 1, -1):
            remainders ^= (remainders >> bit & 1) * (self._generator << bit - degree)
        return remainders


class CoveringCode:
    """Generates anchors for a search within Hamming distance ``threshold``. Words are unsigned 64-bit integers."""

    def __init__(self, threshold: int) -> None:
        self._threshold = threshold
        shifts = lengths_to_offsets([length for length, _, _ in PERFECT_CODES]).tolist()
        self._fields = [
            _PerfectCode(shift, *code, threshold)
            for shift, code in zip(shifts, PERFECT_CODES)
        ]

    def homes(self, words: np.ndarray) -> np.ndarray:
        """Decode each word to its nearest codeword."""
        for field in self._fields:
            words = words ^ field.flips[field.first_flip[field.syndromes(words)]]
        return words

    def anchors_near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs of a word's index and an anchor within the covering radius plus the threshold of that word.

        The radius applies per field, and the threshold is shared across fields. This gives exactly the
        nearest codewords of all words within the threshold: about 165 anchors for two bits.
        """
        word_indices = np.arange(len(words))
        anchors = words
        budget = np.full(len(words), self._threshold)
        for field in self._fields:
            syndromes = field.syndromes(words)[word_indices]
            flip_counts = field.flips_within[budget, syndromes]
            flip_indices = concat_ranges(field.first_flip[syndromes], flip_counts)
            word_indices = np.repeat(word_indices, flip_counts)
            anchors = np.repeat(anchors, flip_counts) ^ field.flips[flip_indices]
            budget = np.repeat(budget, flip_counts) - field.excess[flip_indices]
        return word_indices, anchors
