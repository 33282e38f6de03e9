"""NumPy and Arrow helpers used by operators inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 4 * 2**20

# Intermediate arrays for this many rows fit in the per-core CPU cache.
CACHE_SLICE_ROWS = 2**15


class WorkerSingleton:
    """An object lazily built from broadcast arguments once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *args) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(partial(factory, *args))}
        )

    def get(self):
        """Return this worker's instance, creating it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]


class MemoCache(dict):
    """Memoization cache for a single-argument function. Keys longer than ``longest`` are not cached.

    When full, the cache evicts the newest half of its entries, since frequent keys tend to appear early.
    """

    def __init__(self, func: Callable, entries: int = 2**19, longest: int = 64) -> None:
        self._compute = func
        self._entries = entries
        self._longest = longest

    def __missing__(self, key: Sequence):
        result = self._compute(key)
        if len(self) >= self._entries:
            for _ in range(self._entries - self._entries // 2):
                self.popitem()
        if len(key) <= self._longest:
            self[key] = result
        return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def cache_sized_slices(num_rows: int) -> Iterator[slice]:
    """Yield row slices that fit in the CPU cache, so chained array operations avoid main memory stalls."""
    return (
        slice(start, start + CACHE_SLICE_ROWS)
        for start in range(0, num_rows, CACHE_SLICE_ROWS)
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they all fit."""
    return (
        values.astype(np.int32, copy=False) if values.max(initial=0) < 2**31 else values
    )


def as_unsigned(values: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the array as unsigned integers."""
    return values.view(f"<u{values.itemsize}")


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy for a scalar."""
    return values - values // divisor * divisor


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices totalling roughly ``target_size``, without splitting any item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into slices of roughly ``target_bytes`` to bound memory usage per slice."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def text_slices_with_cleanup(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield the :func:`text_slices` of a batch, then release unused Arrow memory.

    Otherwise, Arrow's pool holds on to executor memory for the lifetime of the Python worker, even when idle.
    """
    yield from text_slices(texts, target_bytes)
    pa.default_memory_pool().release_unused()


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Map ``func`` over :func:`text_slices_with_cleanup` and concatenate. Expects one small result per text."""
    return pa.concat_arrays(list(iter_map_slices(func, [texts])))


def iter_map_slices(
    func: Callable[[pa.Array], pa.Array], batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Lazy :func:`map_slices` for large results, so neither the worker nor the JVM buffers a full batch of output."""
    return (
        func(texts[chunk])
        for texts in batches
        for chunk in text_slices_with_cleanup(texts)
    )


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words from a batch of texts."""

    distinct: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. Each word's ID is its index in the array of distinct words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integers over consecutive segments of the given lengths. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    # Multipliers and shifts from the SplitMix64 finaliser.
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class RowGroups(NamedTuple):
    """Groups of equal rows: ``order`` holds the sort indices and ``starts`` holds each group's offset into them."""

    order: np.ndarray
    starts: np.ndarray

    def representatives(self) -> np.ndarray:
        """Return the index of one row from each group."""
        return self.order[self.starts]

    def sizes(self) -> np.ndarray:
        """Return the number of rows in each group."""
        return np.diff(self.starts, append=len(self.order))

    def of_rows(self) -> np.ndarray:
        """Return the group index of each row."""
        return self.spread(np.arange(len(self.starts)))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group integer ``values`` to one value per row, in the original row order."""
        deltas = np.zeros(len(self.order), values.dtype)
        row_values = np.empty(len(self.order), values.dtype)
        deltas[:1], deltas[self.starts[1:]] = values[:1], np.diff(values)
        row_values[self.order] = deltas.cumsum(dtype=deltas.dtype, out=deltas)
        return row_values


def group_rows(columns: Iterable[np.ndarray]) -> RowGroups:
    """Group integer rows by exact equality, in lexicographic order of their unsigned values.

    Each row's leading bits and index are packed into a 64-bit key so that a direct sort can replace argsort,
    which is several times slower. Rows with equal prefixes are re-sorted only when necessary.
    """
    columns = [as_unsigned(values) for values in columns]
    sort_keys = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(sort_keys).bit_length()
    free_bits, prefix_fields, suffix_cols = 64, [], []
    for values in columns:
        value_bits = int(values.max(initial=0)).bit_length()
        packed_bits = min(value_bits, free_bits - index_bits)
        free_bits -= packed_bits
        if packed_bits:
            prefix_fields.append((values, value_bits - packed_bits, free_bits))
        if packed_bits < value_bits:
            suffix_cols.append(
                values & 2 ** (value_bits - packed_bits) - 1 if packed_bits else values
            )
    for chunk in cache_sized_slices(len(sort_keys)):
        for values, dropped_bits, bit_offset in prefix_fields:
            sort_keys[chunk] |= (values[chunk] >> dropped_bits).astype(
                np.uint64, copy=False
            ) << bit_offset
    sort_keys.sort()
    order = (sort_keys & 2**index_bits - 1).view(np.int64)
    sort_keys >>= index_bits
    suffix_cols = [values.take(order) for values in suffix_cols]
    if suffix_cols:
        _sort_ties(sort_keys, suffix_cols, order)
    return RowGroups(order, run_starts(sort_keys, *suffix_cols))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a fast 16-bit hash of each row of integers."""
    hashes = np.empty(len(columns[0]), np.uint16)
    for chunk in cache_sized_slices(len(hashes)):
        mixed = np.uint32(0)
        for values in columns:
            # Knuth's multiplicative hash constant, approximately 2**32 divided by the golden ratio.
            mixed = (mixed + values[chunk].astype(np.uint32)) * np.uint32(0x9E3779B1)
        hashes[chunk] = mixed >> 16
    return hashes


def _sort_ties(
    prefixes: np.ndarray, suffix_cols: list[np.ndarray], order: np.ndarray
) -> None:
    """Sort ``suffix_cols`` in place within each run of equal ``prefixes``, permuting ``order`` to match."""
    is_descent = np.logical_or.reduce(
        [values[1:] < values[:-1] for values in suffix_cols]
    ) & (prefixes[1:] == prefixes[:-1])
    if is_descent.any():
        tied_prefixes = prefixes[1:][is_descent]
        tied_prefixes = tied_prefixes[run_starts(tied_prefixes)]
        starts, ends = (
            np.searchsorted(prefixes, tied_prefixes, side) for side in ("left", "right")
        )
        indices = concat_ranges(starts, ends - starts)
        run_ids = np.repeat(np.arange(len(starts)), ends - starts)
        sorted_indices = indices[
            group_rows([run_ids, *(values[indices] for values in suffix_cols)]).order
        ]
        for values in (*suffix_cols, order):
            values[indices] = values[sorted_indices]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def list_array(values: Sequence | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(fields: dict) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()
