"""DataFrames whose rows are blocks of NumPy columns, for jobs that have a record for every word of a corpus.

A Spark row per n-gram would make each shuffle many times larger than the corpus. Records are instead shuffled in
compressed chunks, at a few bytes per record. Spark still does all the grouping and joining; this module only
handles serialization and provides the two operations that such jobs are built from: reduce by key and key lookup.

Both operations first reduce each block to its distinct keys, so even a hot key that makes up a third of the corpus
costs one record per block. The sort that deduplicates the keys also groups them by shard, so each chunk is a
contiguous slice. Blocks are bounded in size, and their number grows with the input.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, monotonically_increasing_id

from fleetlens.llm.arrays import (
    RowGroups,
    group_rows,
    hash_rows,
    narrowed,
    lengths_to_offsets,
    concat_ranges,
    fast_mod,
    run_starts,
    mix64,
    as_unsigned,
)
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import own_folder, without_lasting_shuffles

register_module_by_value(__name__)

BLOCK_TEXT_BYTES = 6 * 2**20
RECORDS_PER_SHARD = 1_000_000

# Maximum number of chunks per block in one shuffle. With more, they would be too small to compress.
FAN_OUT = 1024

_SHUFFLE_CHUNK_SCHEMA = "block bigint, content binary"
_STORED_BLOCK_SCHEMA = f"{_SHUFFLE_CHUNK_SCHEMA}, figures array<bigint>"

Arrays = dict[str, np.ndarray]
StatsFn = Callable[[Arrays], Iterable[int]]
Keys = list[np.ndarray]
Partitioner = Callable[[Keys, int], np.ndarray]


def pack_arrays(
    arrays: Arrays, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize and compress named one-dimensional arrays.

    Non-decreasing arrays are delta-encoded; others are stored as offsets from their minimum. The bytes are
    then split by significance into byte planes, which are compressed in turn.
    """
    layout, planes = {}, []
    for name, values in arrays.items():
        if values.itemsize == 1:
            layout[name] = (values.dtype.str, len(values), 1, 0, False)
            planes.append(values.view(np.uint8))
            continue
        bits = as_unsigned(values if values.strides[0] else values[:1])
        delta_encoded = len(bits) > 0 and not np.count_nonzero(bits[1:] < bits[:-1])
        base = bits[0 if delta_encoded else bits.argmin()] if len(bits) else 0
        if delta_encoded and bits[-1] == base:
            layout[name] = (values.dtype.str, len(values), 0, int(base), False)
            continue
        residuals = bits - (
            np.concatenate([bits[:1], bits[:-1]]) if delta_encoded else base
        )
        width = (int(residuals.max(initial=0)).bit_length() + 7) // 8
        layout[name] = (values.dtype.str, len(values), width, int(base), delta_encoded)
        planes += [
            residuals.view(np.uint8)[byte :: residuals.itemsize]
            for byte in range(width)
        ]
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj(
        size=sum(map(len, planes))
    )
    parts = [json.dumps(layout).encode(), b"\n"]
    for plane in planes:
        parts += stream.compress(np.ascontiguousarray(plane)), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> Arrays:
    """Deserialize the output of :func:`pack_arrays`."""
    return _unpack_chunks([packed])


def _unpack_chunks(parcels: list[bytes]) -> Arrays:
    """Deserialize and concatenate packed chunks, decoding each directly into the output arrays."""
    headers = [chunk[: chunk.index(b"\n") + 1] for chunk in parcels]
    layouts = json.loads(b"[%s]" % b",".join(headers))
    arrays = {}
    bounds = {}
    for name in layouts[0]:
        dtypes, lengths, *_ = zip(*(layout[name] for layout in layouts))
        arrays[name] = np.empty(sum(lengths), np.result_type(*set(dtypes)))
        bounds[name] = pairwise(lengths_to_offsets(lengths).tolist())
    decompressor = zstandard.ZstdDecompressor()
    for chunk, header, layout in zip(parcels, headers, layouts):
        data = np.frombuffer(
            decompressor.decompress(memoryview(chunk)[len(header) :]), np.uint8
        )
        for name, (dtype, length, width, base, delta_encoded) in layout.items():
            planes = data[: width * length].reshape(width, length)
            data = data[width * length :]
            out = arrays[name][slice(*next(bounds[name]))]
            if out.dtype == dtype:
                _decode_byte_planes(planes, base, delta_encoded, out)
            else:
                out[:] = _decode_byte_planes(
                    planes, base, delta_encoded, np.empty(length, dtype)
                )
    return arrays


def _decode_byte_planes(
    planes: np.ndarray, base: int, delta_encoded: bool, out: np.ndarray
) -> np.ndarray:
    """Decode byte planes into ``out``. If there are no planes, every value equals ``base``."""
    bits = as_unsigned(out)
    bits[:] = planes[0] if len(planes) else base
    for byte in range(1, len(planes)):
        bits.view(np.uint8)[byte :: bits.itemsize] = planes[byte]
    if delta_encoded:
        bits.cumsum(dtype=bits.dtype, out=bits)
    if base and len(planes):
        bits += base
    return out


def take(records: Arrays, indices: np.ndarray | slice) -> Arrays:
    """Select the same rows from every array."""
    return {name: values[indices] for name, values in records.items()}


def encode_doc_ids(doc_ids: pa.Array) -> Arrays:
    """Encode nullable document ids as a value array and a null mask."""
    return {
        "doc_id": doc_ids.fill_null(0).to_numpy(),
        "no_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
    }


def decode_doc_ids(block: Arrays) -> pa.Array:
    """Restore the nullable document ids encoded by :func:`encode_doc_ids`."""
    return pa.array(block["doc_id"], mask=block["no_id"])


def _no_stats(_: Arrays) -> list[int]:
    return []


def _serialize_block(
    block_id: int, arrays: Arrays, stats_fn: StatsFn
) -> pa.RecordBatch:
    stats = pa.array([list(map(int, stats_fn(arrays)))], pa.list_(pa.int64()))
    return pa.record_batch(
        {"block": [block_id], "content": [pack_arrays(arrays)], "figures": stats}
    )


def _write_blocks(df: DataFrame, path: str) -> None:
    with without_lasting_shuffles(df.sparkSession):
        options = {
            "parquet.page.size.row.check.min": 1,
            "parquet.enable.dictionary": False,
        }
        df.write.options(**options).parquet(path, compression="uncompressed")


def _group_rows_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray | slice]]:
    """Return the distinct destinations and each one's rows, in input order. Already grouped rows are not moved."""
    starts = run_starts(destinations)
    if len(starts) <= FAN_OUT and len(set(destinations[starts].tolist())) == len(
        starts
    ):
        return destinations[starts], [
            slice(*span) for span in pairwise([*starts.tolist(), len(destinations)])
        ]
    destinations = destinations.astype(
        np.min_scalar_type(destinations.max()), copy=False
    )
    order = np.argsort(destinations, kind="stable")
    starts = run_starts(destinations.take(order))
    return destinations[order[starts]], np.split(order, starts[1:])


def _build_shuffle_chunks(
    records: Arrays, destinations: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if len(destinations):
        block_ids, indices_per_block = _group_rows_by_destination(destinations)
        # Distinct records rarely repeat byte sequences. Short accidental matches only cost time and space.
        params = zstandard.ZstdCompressionParameters(
            compression_level=1, min_match=7, hash_log=6
        )
        compressor = zstandard.ZstdCompressor(compression_params=params)
        chunks = [
            pack_arrays(take(records, indices), compressor)
            for indices in indices_per_block
        ]
        yield pa.record_batch({"block": block_ids.astype(np.int64), "content": chunks})


def _relay_destination(records: Arrays, width: int, senders: int) -> np.ndarray:
    """Assign records to intermediate blocks, each serving ``width`` senders and ``1 / width`` of the destinations."""
    return (
        mix64(records["origin"]) % senders // width * width
        + mix64(records["to"]) % width
    )


@dataclass(frozen=True)
class Blocks:
    """At most ``count`` rows, each with a ``block`` id and a ``content`` that ``load`` deserializes into arrays."""

    rows: DataFrame
    count: int
    load: Callable[..., Arrays] = unpack

    @classmethod
    def of(
        cls,
        df: DataFrame,
        split_fn: Callable[[pa.RecordBatch], Iterable[Arrays]],
        path: str,
        stats_fn: StatsFn = _no_stats,
    ) -> "Blocks":
        """Split each record batch into blocks with ``split_fn`` and write them to ``path``."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(0, arrays, stats_fn)
                for batch in batches
                for arrays in split_fn(batch)
            )

        _write_blocks(
            df.mapInArrow(build_blocks, _STORED_BLOCK_SCHEMA).withColumn(
                "block", monotonically_increasing_id()
            ),
            path,
        )
        stored = cls.read(df.sparkSession, path, 0)
        return replace(stored, count=max(stored.rows.count(), 1))

    @classmethod
    def read(cls, spark: SparkSession, path: str, num_blocks: int) -> "Blocks":
        """Read previously stored blocks from ``path``."""
        return cls(spark.read.schema(_STORED_BLOCK_SCHEMA).parquet(path), num_blocks)

    def store(self, path: str, stats_fn: StatsFn = _no_stats) -> "Blocks":
        """Materialize the blocks at ``path``, with per-block statistics from ``stats_fn`` for :meth:`totals`."""
        df = self.to_frame(
            lambda block_id, arrays: [_serialize_block(block_id, arrays, stats_fn)],
            _STORED_BLOCK_SCHEMA,
        )
        _write_blocks(df, path)
        return Blocks.read(df.sparkSession, path, self.count)

    def totals(self, length: int) -> list[int]:
        """Sum each of the first ``length`` statistics across the stored blocks."""
        return list(
            self.rows.agg(
                *(expr(f"coalesce(sum(figures[{i}]), 0)") for i in range(length))
            ).first()
        )

    def map(self, transform_fn: Callable[[Arrays], Arrays]) -> "Blocks":
        """Transform each block. This is lazy, and runs in the same Python call as the next step."""
        load = self.load
        return replace(self, load=lambda content: transform_fn(load(content)))

    def to_frame(
        self, to_batches: Callable[[int, Arrays], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Convert to a regular DataFrame by applying ``to_batches`` to each block's id and arrays."""
        load = self.load

        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield from to_batches(block_id.as_py(), load(content.as_py()))

        return self.rows.select("block", "content").mapInArrow(convert, schema)

    def combine(
        self, other: "Blocks", merge_fn: Callable[[Arrays, Arrays | None], Arrays]
    ) -> "Blocks":
        """Left join ``other`` on block id and merge each pair. Unmatched blocks are merged with None."""
        load, load_other = self.load, other.load
        joined_df = self.rows.join(
            other.rows.selectExpr("block", "content AS other").hint("merge"),
            "block",
            "left",
        )
        return Blocks(
            joined_df.selectExpr("block", "struct(content, other) AS content"),
            self.count,
            lambda pair: merge_fn(
                load(pair["content"]),
                None if pair["other"] is None else load_other(pair["other"]),
            ),
        )

    def send(
        self,
        destination_fn: Callable[[Arrays], np.ndarray],
        num_blocks: int,
        fan_out: int = FAN_OUT,
    ) -> "Blocks":
        """Shuffle records into ``num_blocks`` destination blocks, recording each one's source block as ``origin``.

        Records with the same origin and destination keep their order. With more destinations than
        ``fan_out`` they pass through intermediate blocks, with one extra shuffle per power of ``fan_out``.
        """
        return _shuffle_into_blocks(
            self.parcels(destination_fn, num_blocks, fan_out), num_blocks
        )

    def parcels(
        self,
        destination_fn: Callable[[Arrays], np.ndarray],
        num_blocks: int,
        fan_out: int = FAN_OUT,
    ) -> DataFrame:
        """Return the input to the final shuffle of :meth:`send`: one row per chunk, with its destination block."""
        hops, width = [], fan_out
        while width < num_blocks:
            hops.append(partial(_relay_destination, width=width, senders=self.count))
            width *= fan_out

        def partition_block(block_id: int, arrays: Arrays) -> Iterator[pa.RecordBatch]:
            destinations = destination_fn(arrays)
            return route_records(
                arrays
                | {
                    "to": destinations,
                    "origin": np.broadcast_to(block_id, len(destinations)),
                },
                0,
            )

        def route_records(records: Arrays, hop: int) -> Iterator[pa.RecordBatch]:
            if hop < len(hops):
                return _build_shuffle_chunks(records, hops[hop](records))
            return _build_shuffle_chunks(
                {name: values for name, values in records.items() if name != "to"},
                records["to"],
            )

        chunks_df = self.to_frame(partition_block, _SHUFFLE_CHUNK_SCHEMA)
        for hop in range(1, len(hops) + 1):
            chunks_df = _shuffle_into_blocks(chunks_df, num_blocks).to_frame(
                lambda _, records, hop=hop: route_records(records, hop),
                _SHUFFLE_CHUNK_SCHEMA,
            )
        return chunks_df


def _shuffle_into_blocks(parcels: DataFrame, num_blocks: int) -> Blocks:
    """Group chunks into blocks by block id. Map-side aggregation is skipped because it cannot combine chunks."""
    by_block = parcels.repartition("block").groupBy("block")
    return Blocks(
        by_block.agg(collect_list("content").alias("content")),
        num_blocks,
        _unpack_chunks,
    )


def compute_num_shards(records: int, records_per_shard: int = RECORDS_PER_SHARD) -> int:
    """Return the number of shards for a table of this many records, with a small minimum for parallelism."""
    return max(4, -(-records // records_per_shard))


def by_first_key(keys: Keys, shards: int) -> np.ndarray:
    """Hash-partition keys into shards by their first column."""
    return fast_mod(mix64(keys[0]), shards).astype(np.min_scalar_type(shards))


def _group_keys(keys: Keys, shard_ids: np.ndarray | None = None) -> RowGroups:
    """Group keys exactly, but order them only by shard and first column, which is all that shuffle chunks need.

    The other columns rarely fit in one sort pass, whereas their hash does, and distinguishes nearly all keys.
    """
    first_key, *other_keys = keys
    sort_keys = [first_key] if shard_ids is None else [shard_ids, first_key]
    return group_rows(
        [*sort_keys, hash_rows(other_keys), *other_keys] if other_keys else sort_keys
    )


def _reduce_groups(
    records: Arrays, groups: RowGroups, reducers: dict[str, np.ufunc]
) -> Arrays:
    passthrough = {
        name: values
        for name, values in records.items()
        if name not in (*reducers, "origin")
    }
    reduced = {
        name: reducer.reduceat(records[name][groups.order], groups.starts)
        for name, reducer in reducers.items()
    }
    return take(passthrough, groups.representatives()) | reduced


def _answer(
    questions: Arrays, shard: Arrays | None, keys: Sequence[str], fields: Iterable[str]
) -> Arrays:
    num_requests = len(questions["origin"])
    results = {name: np.zeros(num_requests, np.uint8) for name in fields}
    if shard is not None:
        groups = _group_keys(
            [np.concatenate([shard[name], questions[name]]) for name in keys]
        )
        # The shard's record comes first in its group. Unmatched keys are clipped to the zero padded onto the end.
        match_indices = groups.spread(narrowed(groups.representatives()))[
            len(shard[keys[0]]) :
        ].astype(np.int64)
        for name in fields:
            results[name] = np.pad(shard[name], (0, 1)).take(match_indices, mode="clip")
    return results | {"origin": questions["origin"]}


def _argsort_runs(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, optimized for long runs of equal values."""
    starts = run_starts(values)
    order = np.argsort(values[starts], kind="stable")
    return concat_ranges(starts[order], np.diff(starts, append=len(values))[order])


@dataclass(frozen=True)
class KeyedTable:
    """Records that are unique by ``keys``, partitioned into ``shards`` by ``shard_of``."""

    shards: Blocks
    keys: Sequence[str]
    shard_of: Partitioner = by_first_key

    @classmethod
    def reduced(
        cls,
        records: Blocks,
        keys: Sequence[str],
        shards: int,
        partitioner: Partitioner = by_first_key,
        **reducers: np.ufunc,
    ) -> "KeyedTable":
        """Reduce the named arrays by key, pre-aggregating each block. Other arrays must depend only on the key."""

        def reduce_block(block: Arrays) -> Arrays:
            block_keys = [block[name] for name in keys]
            shard_ids = partitioner(block_keys, shards)
            return _reduce_groups(
                block | {"to": shard_ids}, _group_keys(block_keys, shard_ids), reducers
            )

        def reduce_shard(shard: Arrays) -> Arrays:
            return _reduce_groups(
                shard, group_rows(shard[name] for name in keys), reducers
            )

        return cls(
            records.map(reduce_block).send(itemgetter("to"), shards).map(reduce_shard),
            keys,
            partitioner,
        )

    def map(self, transform_fn: Callable[[Arrays], Arrays]) -> "KeyedTable":
        """Transform or filter the records of each shard. Their keys must not change."""
        return replace(self, shards=self.shards.map(transform_fn))

    def store(self, path: str, stats_fn: StatsFn = _no_stats) -> "KeyedTable":
        """See :meth:`Blocks.store`."""
        return replace(self, shards=self.shards.store(path, stats_fn))

    @contextmanager
    def look_up(
        self,
        blocks: Blocks,
        key_fn: Callable[[Arrays], Keys],
        fields: dict[str, type],
        merge_fn: Callable[[Arrays, Arrays], Arrays],
        num_passes: int = 1,
    ) -> Iterator[Blocks]:
        """Look up ``fields`` for each block's keys and merge them in with ``merge_fn``. Missing keys get zero.

        Only distinct keys are sent to the shards and only values are returned. This reads ``blocks`` again, so it
        must derive from stored blocks. The lookup results are kept until the ``with`` block exits. Querying the
        shards in several passes divides the shuffle space required by ``num_passes``.
        """
        partitioner = self.shard_of
        num_shards = self.shards.count

        def merge_results(block: Arrays, results: Arrays | None) -> Arrays:
            if results is None:
                return merge_fn(
                    block, {name: np.zeros(0, dtype) for name, dtype in fields.items()}
                )
            lookup_keys = key_fn(block)
            groups = _group_keys(lookup_keys, partitioner(lookup_keys, num_shards))
            # Each shard returns its results in request order.
            indices = groups.spread(narrowed(_argsort_runs(results["origin"]))).astype(
                np.int64
            )
            return merge_fn(
                block,
                {
                    name: results[name][indices].astype(dtype, copy=False)
                    for name, dtype in fields.items()
                },
            )

        spark = blocks.rows.sparkSession
        with own_folder(spark, "answers") as temp_dir:
            paths = [f"{temp_dir}/{pass_index}" for pass_index in range(num_passes)]
            for pass_index, path in enumerate(paths):
                _write_blocks(
                    self._ask(blocks, key_fn, fields, pass_index, num_passes), path
                )
            yield blocks.combine(
                _shuffle_into_blocks(
                    spark.read.schema(_SHUFFLE_CHUNK_SCHEMA).parquet(*paths),
                    blocks.count,
                ),
                merge_results,
            )

    def _ask(
        self,
        blocks: Blocks,
        key_fn: Callable[[Arrays], Keys],
        fields: dict[str, type],
        pass_index: int,
        num_passes: int,
    ) -> DataFrame:
        """Query the shards of one pass and return the results as chunks addressed to the requesting blocks."""
        keys = self.keys
        partitioner = self.shard_of
        num_shards = self.shards.count

        def build_requests(block: Arrays) -> Arrays:
            lookup_keys = key_fn(block)
            records = dict(zip(keys, lookup_keys)) | {
                "to": partitioner(lookup_keys, num_shards)
            }
            if num_passes > 1:
                records = take(
                    records,
                    np.flatnonzero(fast_mod(records["to"], num_passes) == pass_index),
                )
            return take(
                records,
                _group_keys(
                    [records[key] for key in keys], records["to"]
                ).representatives(),
            )

        pass_shards = replace(
            self.shards,
            rows=self.shards.rows.filter(col("block") % num_passes == pass_index),
        )
        requests = blocks.map(build_requests).send(itemgetter("to"), num_shards)
        results = requests.combine(
            pass_shards, partial(_answer, keys=keys, fields=fields)
        )
        return results.parcels(itemgetter("origin"), blocks.count)
