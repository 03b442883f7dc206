"""Binary search over sorted array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_upper_bound_index(
    df: DataFrame, output_col: str, array_col: str, value_col: str, longest: int
) -> DataFrame:
    """Add `output_col` with the number of elements in `array_col` that are <= `value_col`.

    Arrays must be sorted ascending and have at most `longest` elements; null arrays are treated as
    empty. The binary search uses one projection per step so that it benefits from Spark codegen.
    A higher-order function would be interpreted and cost more than shuffling the rows.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        candidate_index = f"{output_col} + {1 << bit}"
        step_expr = f"if(get({array_col}, {candidate_index} - 1) <= {value_col}, {candidate_index}, {output_col})"
        df = df.withColumn(output_col, F.expr(step_expr))
    return df
