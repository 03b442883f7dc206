"""Prefix sums using range partitioning, which balances even a heavily skewed key across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.session import checkpoint


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of `values`, grouped by `keys` and sorted by `order`.

    With no keys, all rows form one group. Nulls sort first and count as zero; the order of ties is
    unspecified. Rows are range-partitioned and summed within each partition. Only a partition's
    first key can continue from an earlier partition, so at most one carry per partition is
    broadcast. Range partitioning scans `rows` twice, so checkpoint expensive inputs first.
    """
    passthrough_cols = [name for name in rows.columns if name not in values]
    # Distribute ties by input partition id, which, unlike a row number, is stable across task
    # retries. Tie-breaker ids are assigned only after range partitioning.
    nested = rows.select(
        F.struct("*").alias("row"),
        F.struct(F.lit(0), *keys).alias("key"),
        F.struct(*order, F.spark_partition_id()).alias("place"),
        F.struct(*(value.alias(name) for name, value in values.items())).alias("value"),
    )
    partitioned = checkpoint(
        nested.repartitionByRange("key", "place").withColumns(
            {"range": F.spark_partition_id(), "tie": F.monotonically_increasing_id()}
        )
    )

    def sum_preceding(window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.struct(
            *(F.sum(F.col("value")[name]).over(frame).alias(name) for name in values)
        )

    partition_totals = partitioned.groupBy("key", "range").agg(
        F.struct(*(F.sum(F.col("value")[name]).alias(name) for name in values)).alias(
            "value"
        )
    )
    by_range = Window.partitionBy("key").orderBy("range")
    carries = partition_totals.select(
        "key",
        "range",
        sum_preceding(by_range).alias("carry"),
        F.rank().over(by_range).alias("nth"),
    ).where("nth > 1")
    partial_sums = partitioned.withColumn(
        "inside",
        sum_preceding(Window.partitionBy("key", "range").orderBy("place", "tie")),
    ).join(F.broadcast(carries), ["key", "range"], "left")
    return partial_sums.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(
            (
                F.zeroifnull(F.col("inside")[name]) + F.zeroifnull(F.col("carry")[name])
            ).alias(name)
            for name in values
        ),
    )
