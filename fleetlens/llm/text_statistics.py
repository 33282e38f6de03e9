"""Vectorized text statistics and Unicode script detection, computed one batch of texts at a time."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fleetlens.llm.arrays import WordBatch, group_rows, segment_sums
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 5

# Unicode script names. Letters of any other script, and texts without letters, count as "Other".
SCRIPTS = "Other Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han".split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_counts(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNTS` metrics for each text."""

    def sum_per_text(per_distinct_word: pa.Array) -> np.ndarray:
        return segment_sums(per_distinct_word.to_numpy()[words.ids], words.per_text)

    return {
        "n_words": words.per_text,
        "word_chars": sum_per_text(pc.utf8_length(words.distinct)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_rows = group_rows([text_indices, line_ids]).representatives()
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        text_indices[distinct_rows], minlength=len(texts)
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words covered by an n-gram of :data:`REPEAT_WORDS` words that repeats within the same text."""
    text_indices = words.owners()
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WORDS] == text_indices[REPEAT_WORDS - 1 :]
    )
    # Prefilter on the first two words: few n-grams share them, so few candidates need the full comparison.
    for prefix_length in (2, REPEAT_WORDS):
        groups = group_rows(
            [
                text_indices[starts],
                *(words.ids[starts + offset] for offset in range(prefix_length)),
            ]
        )
        starts = starts[groups.order[np.repeat(groups.sizes() > 1, groups.sizes())]]
    covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WORDS):
        covered[starts + offset] = True
    return segment_sums(covered, words.per_text)


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to :data:`SCRIPTS` index. Non-letters map to ``len(SCRIPTS)``."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), np.uint8)
    for index, pattern in enumerate(
        [*(rf"\p{{Script={name}}}+" for name in SCRIPTS[1:]), r"\P{L}+"], 1
    ):
        for match in regex.finditer(pattern, characters):
            table[slice(*match.span())] = index
    return table


def detect_dominant_scripts(words: WordBatch, script_table: np.ndarray) -> pa.Array:
    """Return the script with the most letters in each text. A mixed-script word counts towards just one script."""
    char_scripts = script_table[
        np.frombuffer(
            "".join(words.distinct.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
    ]
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_scripts = np.minimum.reduceat(
        char_scripts, np.cumsum(lengths) - lengths
    ) % len(SCRIPTS)
    letter_counts = segment_sums(char_scripts < len(SCRIPTS), lengths)
    bin_indices = words.owners() * len(SCRIPTS) + word_scripts[words.ids]
    script_counts = np.bincount(
        bin_indices, letter_counts[words.ids], len(words.per_text) * len(SCRIPTS)
    )
    return pa.array(SCRIPTS).take(
        script_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)
    )
