"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.operators.movements import OCCURRED_WHEN_COL
from stockwright.operators.purchasing import with_lead_days
from stockwright.sources.layout import ITEM_ID_COL

# HyperLogLog with 2^13 registers: about 1.2% standard error in at most 8 kB.
SKETCH_BITS = 13
QUANTILE_ACCURACY = 1000
HEAVY_KEY_COLUMNS = (ITEM_ID_COL, "customer_id", "supplier_id")
# Pre-aggregate per-task sketches into this many groups to bound the fan-in of the final merge.
MERGE_GROUPS = 1024


def _filter_sales_movements(movements: DataFrame) -> DataFrame:
    """Filter to outbound movements that have a customer.

    Duplicates do not affect distinct counts, so deduplication is skipped to avoid a shuffle.
    """
    return movements.where(F.isnotnull("customer_id") & (forms.integer("quantity") < 0))


def _customer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", SKETCH_BITS)


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate")


def estimate_customers_per_item(movements: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers each item has been issued to."""
    estimate = F.hll_sketch_estimate(_customer_sketch()).alias("customer_estimate")
    return (
        _filter_sales_movements(movements)
        .where(F.isnotnull(ITEM_ID_COL))
        .groupBy(ITEM_ID_COL)
        .agg(estimate)
    )


def build_daily_customer_sketches(movements: DataFrame) -> DataFrame:
    """Build one customer HLL `sketch` per `day`, to be stored and merged over any date range."""
    grouped_by_day = _filter_sales_movements(movements).groupBy(
        forms.timestamp_date(OCCURRED_WHEN_COL).alias("day")
    )
    return grouped_by_day.agg(_customer_sketch().alias("sketch")).where(
        F.isnotnull("day")
    )


def estimate_customers_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the approximate distinct customer count for an inclusive date range."""
    return sketches.where(F.col("day").between(first_day, last_day)).agg(
        _merged_estimate()
    )


def estimate_active_customers(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct customers in the trailing `window_days` days for each day with a sketch."""
    window_end_day = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    return (
        sketches.select(
            F.col("day").alias("served"), "sketch", window_end_day.alias("day")
        )
        .groupBy("day")
        .agg(_merged_estimate(), F.max("served").alias("last_served"))
        .where(F.col("last_served") == F.col("day"))
        .drop("last_served")
    )


def estimate_lead_time_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each supplier's promised lead time in days."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = F.percentile_approx(
        "expected_lead_days", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        with_lead_days(orders)
        .dropna(subset=["supplier_id", "expected_lead_days"])
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: tuple[str, ...] = HEAVY_KEY_COLUMNS,
    min_support: float = 0.01,
) -> DataFrame:
    """Find values that make up at least `min_support` of a column's non-null rows, in one pass.

    Values below half of `min_support` are never returned. The sketch tracks enough values to keep
    its error under a tenth of `min_support`, and the threshold is midway between the two bounds.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)

    def build_column_sketch(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("filled"),
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                "sketch"
            ),
        )

    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        df.groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.array(*map(build_column_sketch, columns)).alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("filled").alias("non_null_rows"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "row_estimate"),
            "non_null_rows",
        )
        .where(F.isnotnull("key_value"))
        .where(F.col("row_estimate") >= 0.75 * min_support * F.col("non_null_rows"))
    )
