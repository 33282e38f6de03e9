"""Join strategies not built into Spark: size-checked broadcast join, salted join and as-of join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetlens.operators.slices import (
    SLICE_COL,
    shuffle_partitions,
    slice_window,
    apply_with_overlap,
)

# Roughly a few tens of megabytes, assuming a few numeric columns per row.
BROADCAST_ROWS = 500_000

# Salts are hashed to partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    side_rows: int | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join a narrow ``lookup`` table, using a broadcast join if it is small and :func:`salted_join` otherwise.

    The lookup table is counted unless ``side_rows`` gives an upper bound. Spark's size estimate is
    unreliable here because it ignores rows added by ``explode``. A streaming ``df`` cannot be counted
    for salting, so its micro-batches are shuffled unsalted.
    """
    if (lookup.count() if side_rows is None else side_rows) <= BROADCAST_ROWS:
        return _join(df, broadcast(lookup), keys, how, condition)
    if df.isStreaming:
        return _join(df, lookup.hint("merge"), keys, how, condition)
    return salted_join(df, lookup, keys, how, condition)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the skewed keys of ``left`` across multiple tasks.

    Each skewed key gets a number of salts proportional to its row count. Its ``left`` rows are assigned a
    salt by content hash, and its ``right`` rows are replicated to every salt. Skew is measured on ``left``,
    or on the cheaper ``spread_like`` if given. A key is skewed only if it exceeds a fixed fraction of one
    partition, which bounds the number of keys broadcast.
    """
    skew_source = left if spread_like is None else spread_like
    rows_per_salt = (
        skew_source.count() // (SALTS_PER_PARTITION * shuffle_partitions(left)) + 1
    )
    salt_counts = skew_source.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    skewed_keys = broadcast(
        salt_counts.filter("_salts > 1").select(
            struct(*keys).alias("_crowded"), "_salts"
        )
    )

    def add_salt(df: DataFrame, salt_func: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(skewed_keys, struct(*keys) == col("_crowded"), "left")
        return joined.withColumn("_salt", salt_func(coalesce("_salts", lit(1)))).drop(
            "_crowded", "_salts"
        )

    row_hash = xxhash64(
        to_json(struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    )
    salted_left = add_salt(
        left,
        lambda num_salts: when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0),
    )
    replicated_right = add_salt(
        right, lambda num_salts: explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return _join(
        salted_left, replicated_right.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra ``condition``, keeping only the left key columns."""
    key_aliases = {key: f"_side_{key}" for key in keys}
    predicates = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tolerance_ms: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add ``match`` to each row: the nearest event with the same ``keys``, as a struct of its non-key columns.

    The match is the latest event at or before the row's ``lastupdate``, or with ``forward`` the earliest
    at or after it; null if it is more than ``tolerance_ms`` away. Events must be unique by keys and
    timestamp. Both inputs are unioned and sorted within time slices, so no candidate pairs are generated.
    """
    payload = struct(*(column for column in events.columns if column not in keys))
    unioned = df.unionByName(
        events.select(*keys, "lastupdate", payload.alias("_event")),
        allowMissingColumns=True,
    )
    events_first_order = [
        desc("lastupdate") if forward else asc("lastupdate"),
        col("_event").isNull(),
    ]
    running_window = slice_window(keys, events_first_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest_event = last("_event", ignorenulls=True).over(running_window)
    match = when(
        F.abs(nearest_event["lastupdate"] - col("lastupdate")) <= tolerance_ms,
        nearest_event,
    )
    overlap_kwargs = {"after_ms" if forward else "before_ms": tolerance_ms}
    matched = apply_with_overlap(
        unioned, lambda slices: slices.withColumn("match", match), **overlap_kwargs
    )
    return matched.filter("_event IS NULL").drop("_event", SLICE_COL)
