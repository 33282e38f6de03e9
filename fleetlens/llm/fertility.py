"""Quality filtering based on tokeniser fertility: how well public vocabularies compress a text.

Prose in a given language tokenises at a stable rate. All-caps text, markup and broken encodings split into short
tokens and single bytes, while filler text repeats a few tokens. Three metrics are computed per vocabulary:

- ``chars_per_token``: word characters, plus one space per word, divided by the token count;
- ``fallback_share``: the fraction of tokens that are raw bytes instead of whole characters;
- ``entropy``: token entropy within each 128-token chunk, normalised by its maximum so that it does not
  grow with text length.

A text is rejected if a metric falls outside the tolerance band for its language or, for a rare or unknown
language, its script. Bands are centred on corpus-wide medians, which are computed exactly from histograms.
"""

from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    map_from_entries,
    negative,
    positive,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from fleetlens.llm.arrays import (
    MemoCache,
    WorkerSingleton,
    WordBatch,
    list_array,
    lengths_to_offsets,
    run_starts,
    map_slices,
    split_words,
    struct_array,
    segment_sums,
)
from fleetlens.llm.corpus import unique_column_name, text_or_empty, expand_struct
from fleetlens.llm.text_statistics import (
    COUNTS,
    detect_dominant_scripts,
    build_script_table,
    compute_text_counts,
)
from fleetlens.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.quantiles import with_cumulative_counts, quantile
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize

register_module_by_value(__name__)

ENTROPY_TOKENS = 128

_HISTOGRAM_DECIMALS = 3

_METRICS = ("chars_per_token", "fallback_share", "entropy")
_FERTILITY_FIELDS = f"vocabulary:string,n_tokens:bigint,{','.join(f'{name}:double' for name in _METRICS)}"
_METRICS_SCHEMA = f"{', '.join(f'{name} bigint' for name in COUNTS)}, script string, fertility array<struct<{_FERTILITY_FIELDS}>>"


def _load_sentencepiece_encoder(
    content: bytes,
) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Return a word encoder and a mask of fallback tokens (single bytes and the unknown token)."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return model.encode, np.array(
        [model.is_byte(piece) or model.is_unknown(piece) for piece in range(len(model))]
    )


def _load_byte_level_encoder(
    content: bytes,
) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Return a word encoder and a mask of fallback tokens (those containing a partial character)."""
    ranks = parse_ranks(content)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(encoding.n_vocab, bool)
    is_fallback[
        [
            rank
            for token, rank in ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
    ] = True
    return lambda word: encoding.encode_ordinary(f" {word}"), is_fallback


class _Tokeniser:
    """Encodes each word separately, with a leading space, using a SentencePiece model or a byte-level ranks file."""

    def __init__(self, path: str, content: bytes) -> None:
        self._ids_of, self._is_fallback = (
            _load_byte_level_encoder
            if path.endswith(".tiktoken")
            else _load_sentencepiece_encoder
        )(content)
        self._remembered = MemoCache(self._encode)

    def _encode(self, word: str) -> bytes:
        return array("i", self._ids_of(word)).tobytes()

    def measure(
        self, words: WordBatch, distinct_words: list[str], n_chars: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return ``n_tokens`` and the three metrics for each text. All are 0 for a text without words."""
        encoded = list(map(self._remembered.__getitem__, distinct_words))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        tokens = (
            list_array(np.frombuffer(b"".join(encoded), np.int32), lengths)
            .take(words.ids)
            .flatten()
            .to_numpy()
        )
        n_tokens = segment_sums(lengths[words.ids], words.per_text)
        n_fallbacks = np.diff(
            np.searchsorted(
                np.flatnonzero(self._is_fallback[tokens]), lengths_to_offsets(n_tokens)
            )
        )
        return {
            "n_tokens": n_tokens,
            "chars_per_token": n_chars / np.maximum(n_tokens, 1),
            "fallback_share": n_fallbacks / np.maximum(n_tokens, 1),
            "entropy": _normalised_entropy(tokens, n_tokens),
        }


def _normalised_entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return the total empirical entropy of each text's chunks, divided by its maximum (all tokens distinct)."""
    n_chunks = -(-n_tokens // ENTROPY_TOKENS)
    segment_lengths = np.column_stack(
        [n_tokens, n_chunks * ENTROPY_TOKENS - n_tokens]
    ).ravel()
    padded = np.full(n_chunks.sum() * ENTROPY_TOKENS, -1, np.int32)
    padded[np.repeat(np.tile([True, False], len(n_chunks)), segment_lengths)] = tokens
    sorted_chunks = np.sort(padded.reshape(-1, ENTROPY_TOKENS))
    is_repeat = np.zeros(sorted_chunks.shape, bool)
    is_repeat[:, 1:] = (sorted_chunks[:, 1:] == sorted_chunks[:, :-1]) & (
        sorted_chunks[:, 1:] >= 0
    )
    repeat_indices = np.flatnonzero(is_repeat)
    starts = run_starts(repeat_indices - np.arange(len(repeat_indices)))
    counts = np.diff(starts, append=len(repeat_indices)) + 1
    text_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)[
        repeat_indices[starts] // ENTROPY_TOKENS
    ]
    n_log_n = np.arange(ENTROPY_TOKENS + 1) * np.log2(
        np.arange(ENTROPY_TOKENS + 1).clip(1)
    )
    max_bits = (
        n_tokens // ENTROPY_TOKENS * n_log_n[-1] + n_log_n[n_tokens % ENTROPY_TOKENS]
    )
    return (
        max_bits - np.bincount(text_indices, n_log_n[counts], len(n_chunks))
    ) / np.maximum(max_bits, 1)


class _TextMetricsCalculator:
    """Holds the tokenisers and script table that a worker needs to compute text metrics."""

    def __init__(self, vocabularies: dict[str, tuple[str, bytes]]) -> None:
        self._tokenisers = {
            name: _Tokeniser(*vocabulary) for name, vocabulary in vocabularies.items()
        }
        self._scripts = build_script_table()

    def measure(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        counts = compute_text_counts(texts, words)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        n_chars = counts["word_chars"] + counts["n_words"]
        vocab_metrics = [
            struct_array(
                {"vocabulary": pa.repeat(name, len(texts))}
                | tokeniser.measure(words, distinct_words, n_chars)
            )
            for name, tokeniser in self._tokenisers.items()
        ]
        text_order = (
            np.arange(len(vocab_metrics) * len(texts)).reshape(-1, len(texts)).T.ravel()
        )
        fertility = list_array(
            pa.concat_arrays(vocab_metrics).take(text_order),
            np.full(len(texts), len(vocab_metrics)),
        )
        return struct_array(
            counts
            | {
                "script": detect_dominant_scripts(words, self._scripts),
                "fertility": fertility,
            }
        )


def compute_text_metrics(
    documents: DataFrame, vocabularies: Mapping[str, str]
) -> DataFrame:
    """Add basic counts for ``text``, its ``script``, and its ``fertility`` under each named vocabulary file.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in a 5-gram that occurs more than once in the text).
    Invalid UTF-8 bytes are decoded as the replacement character.
    """
    if not vocabularies:
        raise ValueError("name at least one vocabulary")
    vocab_files = {
        name: (path, read_vocabulary(path)) for name, path in vocabularies.items()
    }
    calculator = WorkerSingleton(
        documents.sparkSession, _TextMetricsCalculator, vocab_files
    )

    @arrow_udf(_METRICS_SCHEMA)
    def measure(texts: pa.Array) -> pa.Array:
        return map_slices(calculator.get().measure, texts)

    return expand_struct(documents, measure(make_valid_utf8(text_or_empty())))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A band extends ``spreads`` robust standard deviations from the median. The metric's ``least_...`` field
    sets a minimum half-width, so that many near-duplicates cannot collapse the band. Bands widen for texts
    shorter than ``steady_tokens``, whose metrics are noisier. A band requires ``min_documents`` distinct texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spreads: float = 4.0
    least_chars_per_token: float = 0.25
    least_fallback_share: float = 0.05
    least_entropy: float = 0.06
    steady_tokens: int = 256
    min_documents: int = 30

    def base_failed(self) -> Column:
        """Return a predicate matching texts that are too short or too repetitive for further checks."""
        return expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )


def _group_columns() -> tuple[Column, Column]:
    """Return the two grouping keys: script/language (null for an unknown language) and script alone."""
    return concat("script", lit("/"), col("lang").cast("string")), col("script")


def fit_bands(metrics_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute the ``median`` and half-width (``reach``) of each ``measure`` by ``vocabulary`` and ``group``.

    Example groups are Latin/de and Latin. Uses all texts that pass the base rules, deduplicated by their metrics.
    """
    deduplicated = (
        metrics_df.filter(~rules.base_failed())
        .select("lang", "script", "fertility")
        .distinct()
    )
    values = deduplicated.select(
        array_compact(F.array(*_group_columns())).alias("groups"), inline("fertility")
    ).unpivot(["groups", "vocabulary"], list(_METRICS), "measure", "value")
    keys = ["group", "vocabulary", "measure"]
    histogram = (
        values.withColumns(
            {"group": explode("groups"), "value": F.round("value", _HISTOGRAM_DECIMALS)}
        )
        .groupBy(*keys, "value")
        .agg(count("*").alias("frequency"))
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    robust_stddev = (quantile("value", 75) - quantile("value", 25)) / 1.349
    min_half_width = coalesce(
        *(
            when(col("measure") == name, getattr(rules, f"least_{name}"))
            for name in _METRICS
        )
    )
    bands = (
        with_cumulative_counts(histogram, keys, "value")
        .groupBy(keys)
        .agg(
            quantile("value", 50).alias("median"),
            greatest(rules.spreads * robust_stddev, min_half_width).alias("reach"),
            F.sum("frequency").alias("documents"),
        )
    )
    return materialize(bands.filter(col("documents") >= rules.min_documents))


def apply_bands(
    metrics_df: DataFrame, bands: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``outside`` (the metrics that violate their bands) and the ``kept`` flag.

    A low fallback share or a high entropy is not a violation. Texts with no matching band are checked
    against the base rules only.
    """
    join_key, lang_bands_col, script_bands_col = (
        unique_column_name(metrics_df, name)
        for name in ("group", "language_bands", "script_bands")
    )
    entry = struct(concat_ws(":", "vocabulary", "measure"), struct("median", "reach"))
    bands_by_group = bands.groupBy("group").agg(map_from_entries(collect_list(entry)))
    n_bands = bands.count()
    for name, group in zip((lang_bands_col, script_bands_col), _group_columns()):
        metrics_df = lookup_join(
            metrics_df.withColumn(join_key, group),
            bands_by_group.toDF(join_key, name),
            [join_key],
            "left",
            n_bands,
        )

    def find_violations(fertility: Column) -> Column:
        width_scale = sqrt(
            greatest(
                try_divide(lit(rules.steady_tokens), fertility["n_tokens"]), lit(1.0)
            )
        )
        violations = []
        for metric, deviation_fn in zip(_METRICS, (F.abs, positive, negative)):
            label = concat_ws(":", fertility["vocabulary"], lit(metric))
            band = coalesce(lang_bands_col, script_bands_col)[label]
            violations.append(
                when(
                    deviation_fn(fertility[metric] - band["median"])
                    > band["reach"] * width_scale,
                    label,
                )
            )
        return array_compact(F.array(*violations))

    all_violations = flatten(transform("fertility", find_violations))
    flagged_df = metrics_df.withColumns(
        {"base_failed": rules.base_failed(), "outside": all_violations}
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("outside") == 0)
    ).drop(join_key, lang_bands_col, script_bands_col)
