"""Tests for block serialization, grouping and routing."""

import tracemalloc
from collections import Counter
from operator import or_

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.arrays import MemoCache, group_rows, narrowed
from fleetlens.llm.blocks import Blocks, KeyedTable, pack_arrays, unpack
from tests.event_log import logged_events

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@settings(deadline=None)
@given(st.lists(LONGS), st.lists(st.floats()), st.binary())
def test_pack_unpack_round_trip(integers, floats, data):
    arrays = {
        "numbers": np.array(integers, np.int64),
        "sorted": np.sort(np.array(integers, np.int64).view(np.uint64)),
        "narrow": np.array(integers, np.int64).astype(np.int32),
        "flags": np.array(integers, np.int64) > 0,
        "reals": np.array(floats, np.float64),
        "data": np.frombuffer(data, np.uint8),
    }
    for name, values in unpack(pack_arrays(arrays)).items():
        assert (values.dtype, values.tobytes()) == (
            arrays[name].dtype,
            arrays[name].tobytes(),
        )


@settings(deadline=None)
@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_group_rows_assigns_one_group_per_distinct_row(rows):
    unsigned_rows = [tuple(value % 2**64 for value in row) for row in rows]
    groups = group_rows(np.array(rows, np.int64).reshape(-1, 3).T)
    assert groups.of_rows().tolist() == [
        sorted(set(unsigned_rows)).index(row) for row in unsigned_rows
    ]


def test_memo_cache_is_bounded():
    cache = MemoCache(str.upper, entries=3, longest=2)
    assert [cache[word] for word in ("a", "b", "long", "c", "d", "a")] == [
        "A",
        "B",
        "LONG",
        "C",
        "D",
        "A",
    ]
    assert list(cache) == ["a", "d"]


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_send_routes_records_in_order_with_direct_or_multi_stage_shuffle(
    spark, tmp_path, fan_out
):
    def to_blocks(batch):
        return [{"value": batch["id"].to_numpy()}]

    def to_batches(block_id, records):
        columns = {
            "block": np.full(len(records["value"]), block_id),
            "origin": records["origin"],
        }
        return [pa.record_batch(columns | {"value": records["value"]})]

    blocks = Blocks.of(
        spark.range(400, numPartitions=7), to_blocks, f"{tmp_path}/blocks"
    )
    shuffled_blocks = blocks.send(lambda records: records["value"] % 20, 20, fan_out)
    rows = shuffled_blocks.to_frame(
        to_batches, "block bigint, origin bigint, value bigint"
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row.block, row.origin))
    assert [(row.block, row.value) for row in sorted_rows] == sorted(
        (value % 20, value) for value in range(400)
    )


def test_unpack_does_not_upcast_narrow_integers():
    values = np.arange(10**6, dtype=np.int32) % 200
    packed = pack_arrays({"values": values})
    tracemalloc.start()
    try:
        unpacked = unpack(packed)["values"]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(unpacked, values)
    assert peak_bytes < 1.5 * values.nbytes


def write_pair_blocks(spark, path, blocks):
    """Write each list of pairs as a block with columns ``a`` and ``b``, downcast to 32 bits where possible."""

    def to_blocks(batch):
        return [
            dict(zip("ab", map(narrowed, np.array(blocks[block_id]).T)))
            for block_id in batch["id"].to_pylist()
        ]

    return Blocks.of(spark.range(len(blocks), numPartitions=2), to_blocks, str(path))


@pytest.mark.parametrize("waves", [1, 2])
def test_count_and_lookup_handle_mixed_key_widths_and_hash_collisions(
    spark, tmp_path, waves
):
    # Enough keys share their first column to guarantee collisions in a 16-bit hash.
    colliding_keys = [(7, b) for b in range(70_000)]
    build_keys = [
        colliding_keys + colliding_keys[::3],
        [(7, 5), (7, 2**32 + 5), (2**31, 1), (2**31, 1)],
        [(1, 1)],
    ]
    probe_keys = [
        *build_keys,
        [(7, 70_000), (1, 1), *((a, 0) for a in range(40))],
        [(2**32 + 1, 1), (7, 6)],
    ]
    records = write_pair_blocks(spark, tmp_path / "learned", build_keys).map(
        lambda block: block | {"n": block["a"] * 0 + 1}
    )
    table = KeyedTable.reduced(records, ["a", "b"], 8, n=np.add).store(
        f"{tmp_path}/table"
    )
    blocks = write_pair_blocks(spark, tmp_path / "asked", probe_keys)
    with table.look_up(
        blocks, lambda block: [block["a"], block["b"]], {"n": int}, or_, waves
    ) as joined:
        actual = joined.to_frame(
            lambda _, block: [pa.record_batch({"n": [block["n"]]})], "n array<bigint>"
        ).collect()
    counts = Counter(pair for block in build_keys for pair in block)
    assert sorted(row.n for row in actual) == sorted(
        [counts[pair] for pair in block] for block in probe_keys
    )


def test_lookup_shuffles_requests_shards_responses_and_blocks_once_each(
    spark, tmp_path
):
    blocks = write_pair_blocks(
        spark, tmp_path / "blocks", [[(a, 1) for a in range(50)]] * 3
    )
    table = KeyedTable.reduced(blocks, ["a"], 4, b=np.add).store(f"{tmp_path}/table")
    with (
        logged_events(spark, tmp_path / "log") as events,
        table.look_up(blocks, lambda block: [block["a"]], {"b": int}, or_) as joined,
    ):
        stored = joined.store(f"{tmp_path}/answered", lambda block: [block["b"].sum()])
    assert stored.totals(1) == [3 * 3 * 50]
    assert (
        len(
            {
                event["Stage ID"]
                for event in events
                if event.get("Task Type") == "ShuffleMapTask"
            }
        )
        == 4
    )
