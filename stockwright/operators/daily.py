"""Windows, recurrences and as-of joins over tables that have one row per item and day.

An item's daily series is bounded by the number of calendar days, regardless of its row count
before aggregation, so a single task can safely process it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.functions.forms import SUPPORTED_DAY_COUNT
from stockwright.operators.joins import join_summary
from stockwright.operators.sorted_arrays import with_upper_bound_index
from stockwright.sources.layout import ITEM_ID_COL

_RUN_DAYS = 64


def item_day_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by day."""
    return Window.partitionBy(ITEM_ID_COL).orderBy("day")


def cumulative_window() -> WindowSpec:
    """Return a window over an item's days up to and including the current row."""
    return item_day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_days_window() -> WindowSpec:
    """Return a window over an item's days before the current row."""
    return item_day_window().rowsBetween(Window.unboundedPreceding, -1)


def all_days_window() -> WindowSpec:
    """Return a window over all of an item's days."""
    return item_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_recurrence(
    daily_df: DataFrame,
    output_col: str,
    initial_value: Column,
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `output_col`, computing each value from the value on the item's previous row.

    `step` receives the previous value (`initial_value` at first) and the current row as a struct.
    """

    def accumulate(elements: Column, initial: Column, merge: Callable) -> Column:
        return F.aggregate(
            elements,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(merge(F.element_at(acc, -1), x))),
        )

    # Appending to an array copies it, so process the series in chunks. The first pass keeps only
    # each chunk's initial value, and the second computes the values within each chunk.
    value_cols = [
        column for column in daily_df.columns if column not in (ITEM_ID_COL, "day")
    ]
    series = F.sort_array(F.collect_list(F.struct("day", *value_cols)))
    chunk_offsets = F.sequence(F.lit(1), F.size("series"), F.lit(_RUN_DAYS))
    chunk_initial_values = accumulate(
        F.col("runs"), initial_value, lambda acc, chunk: F.aggregate(chunk, acc, step)
    )
    rows_with_values = F.transform(
        "runs", lambda row, i: row.withField(output_col, F.get("values", i + 1))
    )
    return (
        daily_df.groupBy(ITEM_ID_COL)
        .agg(series.alias("series"))
        .withColumn(
            "runs",
            F.transform(
                chunk_offsets, lambda offset: F.slice("series", offset, _RUN_DAYS)
            ),
        )
        .withColumn("starts", chunk_initial_values)
        .select(ITEM_ID_COL, F.inline(F.arrays_zip("runs", "starts")))
        .withColumn("values", accumulate(F.col("runs"), F.col("starts"), step))
        .select(ITEM_ID_COL, F.inline(rows_with_values))
    )


def join_as_of(df: DataFrame, daily_df: DataFrame, value_col: str) -> DataFrame:
    """Add the item's latest `value_col` from `daily_df` on or before each row's `day`.

    The value is null if there is no match. Each item's series is collected into a sorted array, so
    `df` is never sorted by day, the join is many-to-one, and Spark can split skewed keys.
    """
    series = F.sort_array(F.collect_list(F.struct("day", value_col)))
    item_series = daily_df.groupBy(ITEM_ID_COL).agg(
        series["day"].alias("_days"), series[value_col].alias("_values")
    )
    joined = join_summary(df, item_series, ITEM_ID_COL, "left")
    indexed = with_upper_bound_index(
        joined, "_passed", "_days", "day", SUPPORTED_DAY_COUNT
    )
    return indexed.select(
        *df.columns, F.get("_values", F.col("_passed") - 1).alias(value_col)
    )
