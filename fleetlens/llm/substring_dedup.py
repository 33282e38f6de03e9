"""Exact substring deduplication using run-length indexes over the repetitive text.

A byte is removed if it is covered by a *window* of ``length`` bytes that also starts earlier in the corpus. A corpus
is too large for a single index, so windows are partitioned by content:

1. A window's *anchor* is its minimizer: a substring a third as long, selected by minimum hash. Consecutive windows
   with the same anchor form a *passage*. Equal windows have equal anchors.
2. Anchors are counted. A passage whose anchor occurs only once cannot match, so it is not shuffled.
3. Each recurring anchor gets a canonical position (``home``), which determines its passages' shuffle key. Anchors
   with nearby canonical positions share a key, so a duplicated range is shuffled in long chunks with little overlap.
4. Each task indexes its chunks in bounded batches, and uses the matching statistics of a
   :class:`RunLengthIndex` over the actual bytes to find the repeated windows.
5. A skewed anchor is salted into parts. The first occurrences within each part are repartitioned by window
   hash and compared again in further rounds until one part remains.

Hashes are only used for partitioning. A collision costs time but never changes the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, flatten
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.arrays import (
    hash_strings,
    list_array,
    merge_spans,
    lengths_to_offsets,
    run_starts,
    mix64,
    slices_by_size,
    struct_array,
    segment_sums,
    text_slices,
)
from fleetlens.llm.blocks import (
    BLOCK_TEXT_BYTES,
    Arrays,
    Blocks,
    KeyedTable,
    encode_doc_ids,
    decode_doc_ids,
    compute_num_shards,
    take,
)
from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.run_length_index import RunLengthIndex
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import (
    materialize,
    create_session_folder,
    without_lasting_shuffles,
)

register_module_by_value(__name__)

MAX_LENGTH = 10_000

_MULTIPLIERS = mix64(np.arange(1, MAX_LENGTH)) | 1

# These sizes keep the working arrays for hashing and for a single index in the CPU cache.
_STRIP_WINDOWS = 2**15
_INDEX_BYTES = 2**18

_PART_BYTES = 2**20

# The anchor never changes in periodic text, so passages are also split after this many windows.
_PERIODIC_WINDOWS = 128

# A key covers _STRETCH_WINDOWS canonical positions, or fewer if their copies would exceed _KEY_WINDOWS windows.
_STRETCH_WINDOWS = 512
_KEY_WINDOWS = 2**15

# Rows with ``text`` are passages to compare; rows without it mark the bytes from ``start`` to ``end`` for removal.
_INT_COLUMNS = ("key", "parts", "part", "doc_id", "block", "start", "end")
_PASSAGE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("text", pa.binary())]
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


def _flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the binary strings and the length of each string."""
    joined = pc.binary_join(
        list_array(strings, [len(strings)]), pa.scalar(b"", strings.type)
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), pc.binary_length(
        strings
    ).to_numpy().astype(np.int64)


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _anchor_positions(chunk: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost candidate whose first few bytes have the minimum hash."""
    hashes, width = chunk.astype(np.uint32), 1
    while step := min(width, min(8, anchor_length) - width):
        hashes = (hashes[:-step] * _MULTIPLIERS[width].astype(np.uint32)) ^ hashes[
            step:
        ]
        width = width + step
    hashes = hashes[: len(chunk) - anchor_length + 1] * _MULTIPLIERS[0].astype(
        np.uint32
    )
    rolling_min = hashes & 0xFFFF0000 | np.arange(len(hashes), dtype=np.uint32)
    width = 1
    while step := min(width, length - anchor_length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min.astype(np.uint16)


def _anchor_changes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the hash of each new anchor."""
    anchor_length = -(-length // 3)
    changes = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, _STRIP_WINDOWS):
        chunk = data[chunk_start : chunk_start + _STRIP_WINDOWS + length - 1]
        positions = _anchor_positions(chunk, length, anchor_length)
        change_offsets = run_starts(positions)
        changes.append(chunk_start + change_offsets)
        anchors.append(
            sliding_window_view(chunk, anchor_length)[positions[change_offsets]]
            @ _MULTIPLIERS[:anchor_length]
        )
    return np.concatenate(changes), np.concatenate(anchors).view(np.int64)


def _with_passages(block: Arrays, length: int) -> Arrays:
    """Add each passage's ``start`` and ``end`` in the block, document index (``owner``), ``anchor`` and ``weight``.

    The weight is 2 if the anchor occurs more than once in the passage, since the passage may then match itself.
    """
    changes, anchors = _anchor_changes(block["data"], length)
    doc_offsets = lengths_to_offsets(block["lengths"])
    window_start_limits = np.maximum(doc_offsets[1:] - length + 1, doc_offsets[:-1])
    split_points = np.sort(np.concatenate([changes, doc_offsets, window_start_limits]))
    split_points = split_points[run_starts(split_points)]
    doc_indices = np.searchsorted(doc_offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_start_limits[doc_indices]
    starts = split_points[:-1][in_bounds]
    stops = split_points[1:][in_bounds]
    doc_indices = doc_indices[in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    group_starts = run_starts(doc_indices, anchors, starts // _PERIODIC_WINDOWS)
    group_sizes = np.diff(group_starts, append=len(starts))
    return block | {
        "start": starts[group_starts],
        "end": stops[group_starts + group_sizes - 1] + length - 1,
        "owner": doc_indices[group_starts],
        "anchor": anchors[group_starts],
        "weight": np.minimum(group_sizes, 2),
    }


def _to_passage_batch(**columns) -> pa.RecordBatch:
    nulls = {
        field.name: pa.nulls(len(columns["start"]), field.type)
        for field in _PASSAGE_SCHEMA
    }
    return pa.record_batch(nulls | columns, schema=_PASSAGE_SCHEMA)


def _anchor_occurrences(block: Arrays) -> Arrays:
    """Return each anchor with its weight and a candidate canonical position (``home``), offset by the block's hash."""
    base_offset = xxhash.xxh3_64_intdigest(block["data"]) >> 2
    return {
        "anchor": block["anchor"],
        "total": block["weight"],
        "home": base_offset + block["start"],
    }


def _assign_anchor_partitions(anchors: Arrays, part_size: int) -> Arrays:
    """Assign a shuffle ``key`` and a number of ``parts`` to each recurring anchor."""
    recurring = take(anchors, anchors["total"] > 1)
    range_size = 2 ** np.log2(
        np.clip(_KEY_WINDOWS / recurring["total"], 1, _STRETCH_WINDOWS)
    ).astype(np.int64)
    key = mix64(recurring["home"] // range_size * _STRETCH_WINDOWS + range_size).view(
        np.int64
    )
    return {
        "anchor": recurring["anchor"],
        "key": key,
        "parts": -(-recurring["total"] // part_size),
    }


def _extract_candidate_passages(number: int, block: Arrays) -> Iterator[pa.RecordBatch]:
    """Yield a block's passages with recurring anchors, merging adjacent ones that have the same key and part."""
    candidates = take(
        {name: block[name] for name in ("start", "end", "owner", "key", "parts")},
        block["parts"] > 0,
    )
    candidates["part"] = (
        mix64(mix64(candidates["start"]) + np.uint64(number)) >> 1
    ).astype(np.int64) % candidates["parts"]
    num_skipped = np.flatnonzero(block["parts"]) - np.arange(len(candidates["part"]))
    runs = run_starts(
        num_skipped, *(candidates[name] for name in ("owner", "key", "parts", "part"))
    )
    run_start = np.repeat(
        candidates["start"][runs], np.diff(runs, append=len(num_skipped))
    )
    group_starts = run_starts(
        run_start, (candidates["start"] - run_start) // _STRETCH_WINDOWS
    )
    merged = take(candidates, group_starts) | {
        "end": np.maximum.reduceat(candidates["end"], group_starts)
    }
    for batch_slice in slices_by_size(
        merged["end"] - merged["start"], BLOCK_TEXT_BYTES
    ):
        passages = take(merged, batch_slice)
        yield _to_passage_batch(
            key=passages["key"] + passages["part"],
            parts=passages["parts"],
            part=passages["part"],
            doc_id=decode_doc_ids(block).take(passages["owner"]),
            block=np.full(len(passages["key"]), number),
            start=passages["start"],
            text=_substrings(block["data"], passages["start"], passages["end"]),
        )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by ``key`` so that no key spans two batches."""
    buffered = pa.RecordBatch.from_pylist([], _PASSAGE_SCHEMA)
    for batch in batches:
        rows = pa.concat_batches([buffered, batch.cast(_PASSAGE_SCHEMA)])
        last_group_start = run_starts(rows["key"].to_numpy())[-1]
        buffered = rows[last_group_start:]
        yield rows[:last_group_start]
    yield buffered


def _compare_passages(
    batches: Iterator[pa.RecordBatch], length: int, part_size: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_key(batches):
        group_sizes = np.diff(run_starts(rows["key"].to_numpy()), append=len(rows))
        is_singleton = np.repeat(group_sizes == 1, group_sizes) & (
            pc.binary_length(rows["text"]).to_numpy() == length
        )
        rows = rows.filter(~is_singleton | (rows["parts"].to_numpy() > 1))
        bounds = np.append(run_starts(rows["key"].to_numpy()), len(rows))
        group_bytes = segment_sums(
            pc.binary_length(rows["text"]).to_numpy() + 1, np.diff(bounds)
        )
        results = []
        for groups in slices_by_size(group_bytes, _INDEX_BYTES):
            results += _find_repeats_in_passages(
                rows[bounds[groups.start] : bounds[groups.stop]], length, part_size
            )
        if results:
            yield pa.concat_batches(results)


def _find_repeats_in_passages(
    passages: pa.RecordBatch, length: int, part_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within these passages, then the windows of salted anchors for the next round."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("doc_id", "block", "start")]
    )
    data, lengths = _flatten_bytes(passages["text"])
    index = RunLengthIndex(data, lengths)
    is_repeat = index.repeats(length)
    block_shifts = passages["start"].to_numpy() - index.starts

    repeat_starts = np.flatnonzero(is_repeat)
    starts, ends = merge_spans(repeat_starts, repeat_starts + length)
    row_indices = np.searchsorted(index.starts, starts, "right") - 1
    yield _to_passage_batch(
        block=passages["block"].take(row_indices),
        start=starts + block_shifts[row_indices],
        end=ends + block_shifts[row_indices],
    )

    parts = passages["parts"].to_numpy()
    if (parts > 1).any():
        row_indices = np.repeat(np.arange(len(lengths)), lengths + 1)
        positions = np.arange(index.size)
        is_pending = (
            ~is_repeat
            & (parts > 1)[row_indices]
            & (positions + length <= (index.starts + lengths)[row_indices])
        )
        row_indices = row_indices[is_pending]
        positions = positions[is_pending]
        part = passages["part"].to_numpy()[row_indices] // part_size
        data_offsets = positions - row_indices
        windows = _substrings(data, data_offsets, data_offsets + length)
        yield _to_passage_batch(
            key=hash_strings(windows).view(np.int64) + part,
            parts=-(-parts[row_indices] // part_size),
            part=part,
            doc_id=passages["doc_id"].take(row_indices),
            block=passages["block"].take(row_indices),
            start=positions + block_shifts[row_indices],
            text=windows,
        )


def _find_repeated_spans(
    texts: Blocks, length: int, part_size: int, folder: str
) -> DataFrame:
    """Return ``block``, ``start`` and ``end`` of spans that cover exactly the repeated windows. Spans may overlap."""

    def run_comparison_round(passages: DataFrame) -> DataFrame:
        partitioned = passages.repartition("key").sortWithinPartitions("key")
        with without_lasting_shuffles(passages.sparkSession):
            return materialize(
                partitioned.mapInArrow(
                    partial(_compare_passages, length=length, part_size=part_size),
                    schema,
                )
            )

    schema = from_arrow_schema(_PASSAGE_SCHEMA)
    blocks = texts.map(partial(_with_passages, length=length))
    num_shards = compute_num_shards(3 * texts.totals(1)[0] // length)
    anchors = KeyedTable.reduced(
        blocks.map(_anchor_occurrences),
        ["anchor"],
        num_shards,
        total=np.add,
        home=np.minimum,
    )
    routes = anchors.map(partial(_assign_anchor_partitions, part_size=part_size)).store(
        f"{folder}/routes"
    )
    with routes.look_up(
        blocks, lambda block: [block["anchor"]], {"key": int, "parts": int}, or_
    ) as routed:
        rounds = [
            run_comparison_round(routed.to_frame(_extract_candidate_passages, schema))
        ]
    while not (pending := rounds[-1].where("key IS NOT NULL")).isEmpty():
        rounds.append(run_comparison_round(pending))
    return (
        reduce(DataFrame.union, rounds)
        .where("key IS NULL")
        .select("block", "start", "end")
    )


def _span_arrays(starts_and_ends: list[int]) -> Arrays:
    starts, ends = np.array(starts_and_ends, np.int64).reshape(-1, 2).T
    return take({"start": starts, "end": ends}, np.argsort(starts))


def _with_spans(block: Arrays, spans: Arrays | None) -> Arrays:
    return block | (spans or _span_arrays([]))


def _remove_spans(_: int, block: Arrays) -> list[pa.RecordBatch]:
    """Remove the bytes covered by the block's spans from each of its documents."""
    doc_offsets = lengths_to_offsets(block["lengths"])
    starts = block["start"]
    ends = block["end"]
    # Insert a one-position gap between documents so that spans from adjacent documents are not merged.
    padding = np.searchsorted(doc_offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + padding, ends + padding)
    doc_indices = (
        np.searchsorted(doc_offsets + np.arange(len(doc_offsets)), starts, "right") - 1
    )
    starts = starts - doc_indices
    ends = ends - doc_indices

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block["data"])
    )
    retained_bytes = block["data"][
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    num_spans = np.bincount(doc_indices, minlength=len(block["lengths"]))
    retained_offsets = lengths_to_offsets(
        block["lengths"] - segment_sums(ends - starts, num_spans)
    )
    columns = {
        "doc_id": decode_doc_ids(block),
        "n_bytes": block["lengths"],
        "removed": list_array(
            struct_array(
                {
                    "start": starts - doc_offsets[doc_indices],
                    "end": ends - doc_offsets[doc_indices],
                }
            ),
            num_spans,
        ),
        "kept": _substrings(
            retained_bytes, retained_offsets[:-1], retained_offsets[1:]
        ),
    }
    return [pa.record_batch(columns)]


def _text_blocks(batch: pa.RecordBatch) -> Iterator[Arrays]:
    for row_slice in text_slices(batch["text"], BLOCK_TEXT_BYTES):
        data, lengths = _flatten_bytes(batch["text"][row_slice])
        yield encode_doc_ids(batch["doc_id"][row_slice]) | {
            "data": data,
            "lengths": lengths,
        }


def remove_repeated_strings(
    documents: DataFrame, length: int = 100, part_size: int | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.

    Texts are processed as UTF-8 bytes, so a span boundary may split a character. An occurrence is earlier if its
    document has a smaller id, or if it starts earlier in the same document; it may overlap its repeat. Matches
    are found in the original input and never cross documents. Null ids sort last, and rows that share an id
    are ordered as they are read. Texts shorter than ``length`` are left unchanged.

    ``part_size`` is the number of passages per part of a skewed anchor, and defaults to about a megabyte of data.
    It has no effect on the result.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"the length must be between 1 and {MAX_LENGTH} bytes")
    part_size = max(2, part_size or _PART_BYTES // (2 * length + _PERIODIC_WINDOWS))
    folder = create_session_folder(documents.sparkSession, "substrings")
    input_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary")
    ).toDF("doc_id", "text")
    texts = Blocks.of(
        input_df, _text_blocks, f"{folder}/texts", lambda block: [len(block["data"])]
    )
    spans = _find_repeated_spans(texts, length, part_size, folder)
    spans_by_block = spans.groupBy("block").agg(
        flatten(collect_list(array("start", "end"))).alias("content")
    )
    return texts.combine(
        Blocks(spans_by_block, texts.count, _span_arrays), _with_spans
    ).to_frame(_remove_spans, _RESULT_SCHEMA)
