"""Column expressions for unit quantities, pack sizes and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions import forms

MONEY_TYPE = "decimal(38,2)"


def clamp_non_negative(col: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(col, F.lit(0))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(col))


def sum_units_in() -> Column:
    """Sum the positive values of `quantity`."""
    return F.sum(clamp_non_negative("quantity")).alias("units_in")


def units_out() -> Column:
    """Sum the negative values of `quantity` and return the absolute total."""
    return F.sum(clamp_non_negative(-F.col("quantity"))).alias("units_out")


def pack_size() -> Column:
    """Return the units per outer pack, or 1 if the catalogue value is missing or invalid."""
    return F.greatest(forms.integer("quantity_per_outer"), F.lit(1))


def lead_time_days() -> Column:
    """Parse an item's supplier lead time, in days, from the catalogue."""
    return forms.integer("lead_time_days").cast("int").alias("lead_time_days")


def total_value(units: Column, price: Column) -> Column:
    """Return the exact sum of `units` (at most nine digits) times `price`, treating nulls as 0."""
    return total(units.cast("decimal(10,0)") * price).cast(MONEY_TYPE)


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide a non-negative integer by a positive one and round up, using integer arithmetic."""
    return F.call_function("div", dividend + divisor - 1, divisor)
