"""Tests that Python workers use bounded memory and release it for the next job. All texts are synthetic."""

import gc
import weakref
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat, size

from fleetlens.llm import bpe, toxicity
from fleetlens.llm.arrays import SLICE_BYTES, map_slices
from fleetlens.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path


@pytest.mark.parametrize("encode", [bpe.encode_texts, bpe.encode_and_decode])
def test_tokens_do_not_accumulate_in_worker_memory(
    spark, tmp_path, monkeypatch, encode
):
    log_path = str(tmp_path / "held")

    class RecordingEncoder(bpe.BacktrackingEncoder):
        def encode(self, texts):
            with open(log_path, "a") as log_file:
                print(pa.total_allocated_bytes(), file=log_file)
            return super().encode(texts)

    monkeypatch.setattr(bpe, "BacktrackingEncoder", RecordingEncoder)
    word_count = SLICE_BYTES // len(" the")
    single_batch_df = spark.range(6, numPartitions=1).select(
        repeat(lit(" the"), word_count).alias("text")
    )
    encoded_df = encode(single_batch_df, vocabulary_path(BYTE_BPE_FILE))
    assert [row[0] for row in encoded_df.select(size("token_ids")).collect()] == [
        word_count
    ] * 6
    allocated_bytes = [int(line) for line in (tmp_path / "held").read_text().split()]
    assert len(allocated_bytes) == 6
    assert allocated_bytes[-1] - allocated_bytes[2] < SLICE_BYTES


def test_encoder_and_caches_are_freed_without_garbage_collection():
    encoder = bpe.BacktrackingEncoder({bytes([byte]): byte for byte in range(256)})
    assert encoder.encode(pa.array([b"ab c"])).to_pylist() == [list(b"ab c")]
    encoder_ref = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


@pytest.mark.parametrize(
    "work",
    [
        lambda batch: map_slices(pa.Array.is_valid, batch["text"]),
        lambda batch: [*toxicity._count_terms([batch])],
    ],
    ids=["scoring", "counting"],
)
def test_unused_arrow_memory_is_released_after_batch(monkeypatch, work):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    work(pa.record_batch({"text": ["some words", "more words"], "label": [0, 1]}))
    pool.release_unused.assert_called_once_with()
