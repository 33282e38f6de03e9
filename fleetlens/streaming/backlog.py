"""Replay a stored backlog in chunks to keep streaming state bounded regardless of history length or fleet size."""

from collections.abc import Iterator

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from fleetlens.functions.clock import DAY_MS
from fleetlens.operators.slices import waves
from fleetlens.sources import storage
from fleetlens.streaming.runtime import Until


def replay_in_chunks(
    df: DataFrame, time_ms: Column, landing_dir: str, fmt: str
) -> Iterator[Until]:
    """Write ``df`` to ``landing_dir`` in event-time-ordered chunks, yielding a run mode when the stream should run.

    Each chunk is one day. Daily volume grows with the fleet, so a backlog too large for one wave of tasks
    is instead split into time ranges that each hold one wave of rows.

    Chunks arrive in event-time order, so no row is late and the watermark evicts each chunk's state before
    the next arrives. Rows are split in a single pass. Small chunks, such as dates from faulty clocks, are
    processed together with the next full chunk. Null timestamps are treated as the Unix epoch.
    """
    spark = df.sparkSession
    storage.make_folder(spark, landing_dir)
    with storage.own_folder(spark, "backlog") as staging_dir:
        storage.write_split(
            _assign_chunks(df, time_ms), f"{staging_dir}/rows", "portion", fmt
        )
        chunks = {
            int(path.rpartition("=")[2]): path
            for path in storage.glob(spark, f"{staging_dir}/rows", "portion=*")
        }
        sizes = {
            chunk_id: storage.size_in_bytes(spark, path)
            for chunk_id, path in chunks.items()
        }
        min_bytes, last_chunk_id, pending_bytes = (
            max(sizes.values(), default=0) / 2,
            max(chunks, default=None),
            0,
        )
        for chunk_id in sorted(chunks):
            storage.move(spark, chunks[chunk_id], f"{landing_dir}/portion-{chunk_id}")
            pending_bytes += sizes[chunk_id]
            if pending_bytes >= min_bytes and chunk_id != last_chunk_id:
                pending_bytes = 0
                yield Until.CAUGHT_UP
    yield Until.DRAINED


def _assign_chunks(df: DataFrame, time_ms: Column) -> DataFrame:
    """Add ``portion``, a chunk ID that is non-decreasing in time. Rows with the same timestamp share a chunk."""
    timed_df = df.withColumn("_at_ms", coalesce(time_ms, lit(0)))
    num_waves = waves(df, df.count())
    if num_waves > 1:
        discretizer = QuantileDiscretizer(
            numBuckets=num_waves,
            relativeError=0.01 / num_waves,
            inputCol="_at_ms",
            outputCol="portion",
        )
        chunked_df = discretizer.fit(timed_df).transform(timed_df)
    else:
        chunked_df = timed_df.withColumn("portion", expr(f"_at_ms div {DAY_MS}"))
    return chunked_df.select(*df.columns, col("portion").cast("bigint"))
