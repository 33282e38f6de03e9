"""Skew-resistant window computations over groups that are too large for one task.

``Window.partitionBy("id")`` sends a vehicle's whole history to one task, and a single faulty unit
can produce a third of the feed. Each group is therefore split into *slices*: contiguous ranges of
its sort order, identified by ``SLICE_COL``. Window functions run on the slices in parallel, and
dependencies across slice boundaries are handled separately:

* :func:`apply_with_overlap` replicates rows near a boundary into the adjacent slice;
* :func:`with_cross_slice_columns` recomputes the boundary rows of each slice in a second pass;
* :func:`running_total`, :func:`running_max` and :func:`with_preceding_top_values` seed each slice
  with an aggregate of the preceding slices.

Results match those of the unsliced window. Keys must not be null, and rows that tie in the sort
order must be interchangeable.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.clock import HOUR_MS, as_column, floor_to
from fleetlens.sources.storage import materialize

SLICE_COL = "_slice"

# A single task sorts this many rows quickly, so slices up to this size are never worth splitting.
HARMLESS_SLICE_ROWS = 100_000
# The parts of a split slice are hash-partitioned, which only balances if each partition gets several.
_PARTS_PER_PARTITION = 4
# A single task can sort or aggregate this many reports in a few hundred megabytes of memory.
TASK_ROWS = 500_000

Order = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def slice_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Return a window partitioned by ``keys`` and slice, sorted by ``order``."""
    return Window.partitionBy(*keys, SLICE_COL).orderBy(*order)


def skew_threshold(rows: int, num_partitions: int) -> int:
    """Return the row count above which a group is skewed, given ``rows`` total rows in ``num_partitions``."""
    return max(HARMLESS_SLICE_ROWS, rows // num_partitions)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _parallel_tasks(rows: DataFrame) -> int:
    return min(
        rows.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(rows)
    )


def waves(rows: DataFrame, count: int) -> int:
    """Return the number of task waves needed to process ``count`` rows at :data:`TASK_ROWS` rows per task."""
    return math.ceil(count / (TASK_ROWS * _parallel_tasks(rows)))


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` so that partitions average at most :data:`TASK_ROWS` rows.

    By default Spark never exceeds the configured partition count and coalesces by compressed size,
    which is a poor estimate of sort memory. That default is used only when one wave of tasks is enough.
    """
    num_waves = waves(rows, count)
    return (
        rows.repartition(num_waves * _parallel_tasks(rows), *keys)
        if num_waves > 1
        else rows.repartition(*keys)
    )


def detect_skewed_groups(
    rows: DataFrame, *group: Column | str, weight: Column | int = 1
) -> Column | None:
    """Return a predicate matching the groups above :func:`skew_threshold`, or None if there are none.

    Triggers a Spark job that reads only the ``group`` columns and aggregates before the shuffle. There
    are fewer skewed groups than partitions, which bounds the number of counts collected. For
    pre-aggregated input, ``weight`` is the number of rows that each row represents.
    """
    return profile_skew(rows, *group, weight=weight)[1]


def profile_skew(
    rows: DataFrame, *group: Column | str, weight: Column | int = 1
) -> tuple[int, Column | None]:
    """Return the total weight of ``rows`` and the :func:`detect_skewed_groups` predicate, using a single job."""
    group_hash = xxhash64(*group)
    num_partitions = shuffle_partitions(rows)
    weighted = rows.select(group_hash.alias("group"), lit(weight).alias("weight"))
    counts = weighted.rollup("group").agg(F.sum("weight").alias("count"))
    top_counts = dict(counts.orderBy(desc("count"), "group").take(num_partitions + 1))
    total = top_counts.pop(None, 0)
    threshold = skew_threshold(total, num_partitions)
    skewed_hashes = [
        hash_value for hash_value, size in top_counts.items() if size > threshold
    ]
    return total, group_hash.isin(skewed_hashes) if skewed_hashes else None


def assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, by: Column
) -> DataFrame:
    """Add ``SLICE_COL`` so that no slice exceeds :func:`skew_threshold`.

    ``by`` defines the initial slices and must be an integer that is non-decreasing in ``order``, such
    as the hour. It cannot separate rows that share one value (from a stuck clock or a message sent in
    a loop), so the initial slices are counted first and the skewed ones are split.
    """
    rows = rows.withColumn(SLICE_COL, by.cast("bigint"))
    is_skewed = detect_skewed_groups(rows, *keys, SLICE_COL)
    return rows if is_skewed is None else _split(rows, keys, order, is_skewed)


def _split(
    rows: DataFrame, keys: Sequence[str], order: Order, is_skewed: Column
) -> DataFrame:
    """Range-partition skewed slices into even parts. ``SLICE_COL`` becomes a (slice, part) struct."""
    # Range boundaries and the tie-breaker are non-deterministic, so materialize the result before use.
    split_rows = materialize(
        rows.filter(is_skewed)
        .withColumn("_copy", monotonically_increasing_id())
        .repartitionByRange(
            _PARTS_PER_PARTITION * shuffle_partitions(rows),
            *keys,
            SLICE_COL,
            *order,
            "_copy",
        )
        .select(*rows.columns, spark_partition_id().alias("_part"))
    )
    non_skewed_rows = rows.filter(~is_skewed).withColumn("_part", lit(0))
    return (
        non_skewed_rows.unionByName(split_rows)
        .withColumn(SLICE_COL, struct(SLICE_COL, "_part"))
        .drop("_part")
    )


def apply_with_overlap(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *,
    before_ms: int = 0,
    after_ms: int = 0,
) -> DataFrame:
    """Apply ``transform`` to time slices padded with ``before_ms`` of lookback and ``after_ms`` of lookahead.

    A window may include rows beyond these limits, so ``transform`` must check the time gap itself.
    Slices are ranges of ``lastupdate``, so a group must have few rows per millisecond. The result
    keeps ``SLICE_COL`` and is partitioned by it.
    """
    slice_ms = max(HOUR_MS, 4 * (before_ms + after_ms))
    primary_slice = floor_to("lastupdate", slice_ms)
    if before_ms == after_ms == 0:
        return transform(rows.withColumn(SLICE_COL, primary_slice))
    first, last = (
        floor_to(F.col("lastupdate") + offset_ms, slice_ms)
        for offset_ms in (-after_ms, before_ms)
    )
    overlapping = rows.withColumn(
        SLICE_COL, explode(sequence(first, last, lit(slice_ms)))
    )
    return transform(overlapping).filter(F.col(SLICE_COL) == primary_slice)


def with_cross_slice_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: WindowColumns,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window ``columns`` that look at most ``before`` rows back and ``after`` rows ahead.

    Requires ``SLICE_COL``. Rows whose window frame is truncated by a slice boundary are recomputed
    over the group's boundary rows: the first and last ``before + after`` rows of every slice. Both
    passes reuse the same shuffle.
    """
    window = slice_window(keys, order)

    def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
        at_start = F.row_number().over(window) <= head_rows
        return (
            at_start | lead(SLICE_COL, tail_rows).over(window).isNull()
            if tail_rows
            else at_start
        )

    helper_cols = {
        "_place": F.row_number().over(window),
        "_seam": is_near_boundary(before + after, before + after),
        "_cut_off": is_near_boundary(before, after),
    }
    interior_rows = rows.withColumns(helper_cols | columns(window)).filter(
        "NOT _cut_off"
    )
    boundary_window = Window.partitionBy(*keys).orderBy(SLICE_COL, "_place")
    boundary_rows = (
        rows.withColumns(helper_cols)
        .filter("_seam")
        .withColumns(columns(boundary_window))
        .filter("_cut_off")
    )
    return interior_rows.unionByName(boundary_rows).drop(*helper_cols)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_slice_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return slice_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column | str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, as ``name``. Requires ``SLICE_COL``."""
    sums = rows.groupBy(*keys, SLICE_COL).agg(F.sum(value).alias("_before"))
    offsets = sums.withColumn(
        "_before",
        coalesce(F.sum("_before").over(_preceding_slices_window(keys)), lit(0)),
    )
    total = F.col("_before") + F.sum(value).over(_running_slice_window(keys, order))
    # Every row has a match, but a left join lets the optimizer eliminate it when the total is unused.
    return (
        rows.join(offsets, [*keys, SLICE_COL], "left")
        .withColumn(name, total)
        .drop("_before")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``name``. Requires ``SLICE_COL``."""
    return running_total(rows, keys, order, lit(1), name)


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column | str, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``value``, including the current row, as ``name``. Requires ``SLICE_COL``."""
    slice_maxima = rows.groupBy(*keys, SLICE_COL).agg(F.max(value).alias("_before"))
    preceding_maxima = slice_maxima.withColumn(
        "_before", F.max("_before").over(_preceding_slices_window(keys))
    )
    cumulative_max = greatest(
        "_before", F.max(value).over(_running_slice_window(keys, order))
    )
    return (
        rows.join(preceding_maxima, [*keys, SLICE_COL])
        .withColumn(name, cumulative_max)
        .drop("_before")
    )


def with_preceding_top_values(
    rows: DataFrame, keys: Sequence[str], order: Order, value: str, names: Sequence[str]
) -> DataFrame:
    """Add the largest, second largest, ... ``value`` among the preceding rows as the columns ``names``.

    Requires ``SLICE_COL``. A column is null when there are too few preceding rows to fill it.
    """
    seed_cols = [f"_seed_{name}" for name in names]
    top_rows = (
        rows.select(*keys, SLICE_COL, value)
        .withColumn("_place", F.row_number().over(slice_window(keys, [desc(value)])))
        .filter(F.col("_place") <= len(names))
    )
    window = Window.partitionBy(*keys).orderBy(SLICE_COL, "_place")
    seeds = _with_running_top_values(
        top_rows, window, value, {col: lit(None) for col in seed_cols}
    ).filter("_place = 1")
    seeded = rows.join(seeds.select(*keys, SLICE_COL, *seed_cols), [*keys, SLICE_COL])
    return _with_running_top_values(
        seeded, slice_window(keys, order), value, dict(zip(names, seed_cols))
    ).drop(*seed_cols)


def _with_running_top_values(
    rows: DataFrame, window: WindowSpec, value: str, seeds: dict[str, Column | str]
) -> DataFrame:
    """Add one running maximum per rank, passing the lesser of it and ``value`` on to the next rank."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.col(value)
    for name, seed in seeds.items():
        rows = rows.withColumn(
            name, greatest(as_column(seed), F.max(candidate).over(preceding_window))
        )
        candidate = when(F.col(name).isNotNull(), least(value, name))
    return rows


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Add the 1-based row number within each group as ``name``, for any sort order. Materializes ``rows`` first."""
    rows = materialize(rows.withColumn(SLICE_COL, lit(0)))
    is_skewed = detect_skewed_groups(rows, *keys, SLICE_COL)
    if is_skewed is None:
        return rows.withColumn(
            name, F.row_number().over(slice_window(keys, order)).cast("bigint")
        ).drop(SLICE_COL)
    return with_row_number(
        _split(rows, keys, order, is_skewed), keys, order, name
    ).drop(SLICE_COL)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number as ``name``.

    Spark's window group limit optimization filters before the shuffle, so large groups cause no skew.
    It only applies up to a configured threshold; above that, groups are ranked in slices.
    """
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(rows, keys, order, name).filter(F.col(name) <= count)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn(name, row_number)
        .filter(F.col(name) <= count)
        .withColumn(name, F.col(name).cast("bigint"))
    )
