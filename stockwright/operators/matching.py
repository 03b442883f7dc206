"""First-in, first-out (FIFO) allocation of supply to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.scan import LastNonNull, RunningSum, Total, scan


def match_supply_to_demand(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Match each key's n-th unit of supply to its n-th unit of demand, both sorted by `order_by`.

    Each input row needs positive `units`, an `is_demand` flag and a `line` struct with its details.
    The result contains the key, the `demand` and `supply` lines, and the matched `units`. `supply`
    is null for unmet demand.

    Running totals map supply rows and demand rows to contiguous unit ranges within each key. Every
    range start begins an interval that belongs to one row from each side, so merging the two
    sorted sequences finds all matches without a join.
    """
    ranges = _compute_unit_ranges(df, key, order_by)
    merged = scan(
        ranges, [key], ["start"], asks=LastNonNull("demand"), has=LastNonNull("supply")
    )
    demand_range = F.col("asks")
    supply_range = F.col("has")
    has_both_ranges = demand_range.isNotNull() & supply_range.isNotNull()
    matched_units = F.when(
        has_both_ranges,
        F.least(demand_range["end"], supply_range["end"]) - F.col("start"),
    )
    allocations = F.array(
        F.struct(matched_units.alias("units"), supply_range["line"].alias("supply")),
        F.struct(F.col("uncovered").alias("units"), F.lit(None).alias("supply")),
    )
    return merged.select(
        key, demand_range["line"].alias("demand"), F.inline(allocations)
    ).where("units > 0")


def _compute_unit_ranges(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each `demand` and `supply` range with its `start` offset, dropping unused supply."""
    is_demand = F.col("is_demand")
    # Demand sorts last, so on demand rows `supplied` is the key's total supply.
    running_totals = scan(
        df,
        [key],
        ["is_demand", *order_by],
        supplied=RunningSum(F.when(~is_demand, F.col("units"))),
        demanded=RunningSum(F.when(is_demand, F.col("units"))),
        whole_demand=Total(F.when(is_demand, F.col("units"))),
    )
    end = F.when(is_demand, F.col("demanded")).otherwise(F.col("supplied"))
    unit_range = F.struct("line", end.alias("end"))
    start = end - F.col("units")
    uncovered_units = F.least("units", F.col("demanded") - F.col("supplied"))
    return running_totals.where(start < F.col("whole_demand")).select(
        key,
        start.alias("start"),
        F.when(is_demand, unit_range).alias("demand"),
        F.when(~is_demand, unit_range).alias("supply"),
        F.when(is_demand, uncovered_units).alias("uncovered"),
    )
