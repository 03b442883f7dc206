"""Skew-tolerant join and top-k helpers that check data size before broadcasting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.session import checkpoint_and_measure

MAX_BROADCAST_BYTES = 128 << 20
MAX_KEY_RANGES = 32
# Tables estimated above this size are counted, and not broadcast if they exceed the row limit.
SKIP_COUNT_MAX_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the measured size is at most `limit` bytes.

    Use this for a join side that is almost always small but whose size Spark cannot estimate.
    Without the hint, Spark would learn the size only after starting to shuffle the large side.
    """
    checkpointed, size_bytes = checkpoint_and_measure(
        rows, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return F.broadcast(checkpointed) if size_bytes <= limit else checkpointed


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to `keys`, such as the keys of a new batch.

    The table is not shuffled unless the keys are too large to broadcast.
    """
    return df.join(broadcast_if_small(keys), keys.columns, "semi")


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a range predicate covering every value in the single integer column of `keys`.

    It may also match a few other values. Unlike a join, the predicate is pushed down to the scan,
    where it skips the data between the ranges in sorted files.
    """
    (key_name,) = keys.columns
    key_col = F.col(key_name)
    min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.floor(key_col / float((max_key - min_key) // MAX_KEY_RANGES + 1))
    ranges = keys.dropna().groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    return reduce(or_, (key_col.between(low, high) for _, low, high in ranges))


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary that was already grouped or joined on the same key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A summary already partitioned by the join key would be joined in place, sending all
    rows of a hot key to one task. Rebalancing it first enables the split and exposes its actual
    size, so Spark can broadcast it when it is small enough.
    """
    return df.join(summary.hint("rebalance"), on, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, row_id_col: str
) -> DataFrame:
    """Left-join a large DataFrame, possibly with many null keys, to a lookup with few rows per key.

    A hash join avoids sorting `df`, so each task holds only its partition of `lookup`. To avoid
    skew, rows with a null key are distributed by `row_id_col`, which must have the join key's type.
    """
    if _is_broadcastable(lookup):
        return df.join(lookup, join_key, "left")
    lookup_key = F.col("_wanted")
    # The second condition is implied by the first, but adds `row_id_col` to the shuffle key.
    join_condition = (F.col(join_key) == lookup_key) & (
        F.coalesce(join_key, row_id_col) == lookup_key
    )
    build_side = lookup.withColumnRenamed(join_key, "_wanted").hint("shuffle_hash")
    return df.join(build_side, join_condition, "left").drop("_wanted")


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark would broadcast `df`, with a row limit for highly compressed data."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= threshold and (
        size_bytes <= SKIP_COUNT_MAX_BYTES or df.count() <= MAX_BROADCAST_ROWS
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `position`.

    Spark also applies the limit before the shuffle, so each task sends few rows even for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
