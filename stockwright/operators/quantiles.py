"""Exact quantiles per key, without collecting all of a key's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.scan import RunningSum, Total, scan

MEDIAN = Fraction(1, 2)


def compute_exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **probabilities: Fraction
) -> DataFrame:
    """Return one row per key with its total `count` and a column for each requested quantile.

    The `count` column of `histogram` holds the frequency of each value. Uses the nearest-rank
    method: the p-quantile of n ascending values has rank ceil(n * p), and p = 0 gives the minimum.
    """
    cumulative_counts = scan(
        histogram, keys, [value_col], reached=RunningSum("count"), size=Total("count")
    )

    def quantile(probability: Fraction) -> Column:
        reaches_rank = (
            F.col("reached") * probability.denominator
            >= F.col("size") * probability.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
