"""Helpers for sizing shuffle partitions by row count.

Spark sizes shuffle partitions by compressed bytes, up to a fixed partition count. Narrow rows use
many times their compressed size in a hash table or sort, so these helpers use row counts instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.stockwright.taskRows"
DEFAULT_TASK_ROWS = 500_000


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the approximate `row_count`.

    A later aggregation, window or join on the same keys needs no additional shuffle. Input that
    fits in a single task is returned unchanged.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def deduplicate_by_key(
    df: DataFrame, key: str, max_row_count: int | None = None
) -> DataFrame:
    """Keep one row per key. Triggers a count unless `df` is streaming or `max_row_count` is given.

    Nearly all keys are unique, so partial aggregation before the shuffle would only make each map
    task buffer its entire input.
    """
    if not df.isStreaming:
        df = repartition_by_row_count(
            df, df.count() if max_row_count is None else max_row_count, key
        )
    return df.dropDuplicates([key])
