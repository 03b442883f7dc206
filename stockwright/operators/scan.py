"""Skew-tolerant window functions: running sums, lags and row numbers.

A window partitioned by a key sends all rows for that key to one task. `scan` range-partitions each
hot key into slices of roughly equal size, evaluates the window within each slice, and carries
partial results across slices. All other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.operators.sorted_arrays import with_upper_bound_index
from stockwright.session import checkpoint, checkpoint_and_count, checkpoint_and_measure

SLICE_ROWS_SETTING = "spark.stockwright.sliceRows"
# Sorting this many rows in one task is faster than the two extra passes that slicing requires.
DEFAULT_SLICE_ROWS = 500_000
MAX_CUTS = 16_384
SAMPLES_PER_BOUNDARY = 8

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
# Including `_is_hot` in the window's partition keys lets Spark push filters on it below the shuffle.
_SLICE_COLUMNS = ("_is_hot", "_slice")


class Measure(Protocol):
    """A window calculation that `scan` evaluates over the ordered rows of each key."""

    def inside(self, rows: WindowSpec) -> Column:
        """Evaluate the measure within a single slice."""

    def summary(self, place: Column, is_boundary: Column) -> Column:
        """Return the partial aggregate that other slices need from this slice.

        `place` is the sort key. `is_boundary` marks the last row of each slice but the final one.
        """

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into this slice from the other slices of the same key."""

    def combine(self, local_value: Column, carry: Column) -> Column:
        """Merge the slice-local value with `carry`, which is null if there is nothing to carry."""


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of `value` through the current row, treating nulls as 0."""

    value: Column | str

    def inside(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(rows, Window.currentRow))

    def summary(self, place: Column, is_boundary: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(slice_window, -1))

    def combine(self, local_value: Column, carry: Column) -> Column:
        return F.zeroifnull(local_value) + F.zeroifnull(carry)


@dataclass(frozen=True)
class Total(RunningSum):
    """Sum of `value` over all rows of the key, treating nulls as 0."""

    def inside(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(
            _cumulative_frame(rows, Window.unboundedFollowing)
        )

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        key_total = F.sum(summary).over(
            _cumulative_frame(slice_window, Window.unboundedFollowing)
        )
        return key_total - F.zeroifnull(summary)


@dataclass(frozen=True)
class LastNonNull:
    """Last non-null `value` through the current row (forward fill)."""

    value: Column | str

    def inside(self, rows: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            _cumulative_frame(rows, Window.currentRow)
        )

    def summary(self, place: Column, is_boundary: Column) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), place))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            _cumulative_frame(slice_window, -1)
        )

    def combine(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)


@dataclass(frozen=True)
class Lag:
    """Value of `column` in the previous row, or null for the first row of a key."""

    column: str

    def inside(self, rows: WindowSpec) -> Column:
        # Wrap in a struct to distinguish "no previous row" from "previous value is null".
        return F.lag(F.struct(self.column)).over(rows)

    def summary(self, place: Column, is_boundary: Column) -> Column:
        return F.max(F.when(is_boundary, F.col(self.column)))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lag(summary).over(slice_window)

    def combine(self, local_value: Column, carry: Column) -> Column:
        return F.when(local_value.isNull(), carry).otherwise(local_value[self.column])


def row_position() -> Measure:
    """Return a measure for the 1-based row number within each key."""
    return RunningSum(F.lit(1))


def slice_rows(rows: DataFrame) -> int:
    """Return the target number of rows per slice from the session config."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **measures: Measure
) -> DataFrame:
    """Add a column for each measure, computed per key in ascending `order` with nulls first.

    With no keys, the window is global. Ties are broken in an arbitrary but fixed order, so even
    identical rows can be spread across slices. The input is checkpointed and then shuffled once.
    Only the slice boundaries and one summary per slice are broadcast, both bounded by MAX_CUTS.
    """
    return _scan(rows, keys, order, measures).select(*rows.columns, *measures)


def scan_where_any(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    predicate: Column,
    /,
    **measures: Measure,
) -> DataFrame:
    """Run `scan` and keep all rows of the keys where at least one row satisfies `predicate`.

    The predicate may reference the measures and is evaluated in the task that scans the key. Only
    hot keys are scanned twice, to propagate matches across slices; MAX_CUTS bounds that broadcast too.
    """
    scanned = _scan(rows, keys, order, measures)
    keys = list(keys) or ["_all"]
    if "_slice" not in scanned.columns:
        key_has_match = F.bool_or(predicate).over(Window.partitionBy(*keys))
    else:
        key = F.struct(*keys)
        matching_hot_keys = (
            scanned.where(F.col("_is_hot") & predicate)
            .select(key.alias("_passing"))
            .distinct()
        )
        scanned = scanned.join(
            F.broadcast(checkpoint(matching_hot_keys)), key == F.col("_passing"), "left"
        )
        slice_has_match = F.bool_or(predicate).over(
            Window.partitionBy(*keys, *_SLICE_COLUMNS)
        )
        key_has_match = slice_has_match | F.isnotnull("_passing")
    return (
        scanned.withColumn("_passes", key_has_match)
        .where("_passes")
        .select(*rows.columns, *measures)
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add the measure columns, retaining the internal partitioning columns."""
    rows_with_id, count = checkpoint_and_count(
        rows.withColumns({"_all": F.lit(True), "_row": F.monotonically_increasing_id()})
    )
    keys = list(keys) or ["_all"]
    order = [*order, "_row"]

    sliced = _slice_hot_keys(rows_with_id, keys, order, count)
    if sliced is None:
        scanned = _with_local_measures(rows_with_id, keys, order, measures).withColumns(
            {f"_carry_{name}": F.lit(None) for name in measures}
        )
    else:
        carries = _compute_slice_carries(sliced.where("_is_hot"), keys, order, measures)
        scanned = _with_local_measures(
            sliced, [*keys, *_SLICE_COLUMNS], order, measures
        ).join(
            F.broadcast(carries), F.struct(*keys, "_slice") == F.col("_piece"), "left"
        )
    return scanned.withColumns(
        {
            name: measure.combine(F.col(f"_{name}"), F.col(f"_carry_{name}"))
            for name, measure in measures.items()
        }
    )


def _with_local_measures(
    rows: DataFrame,
    partition_cols: list[str],
    order: list[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return rows.withColumns(
        {f"_{name}": m.inside(window) for name, m in measures.items()}
    )


def _slice_hot_keys(
    rows: DataFrame, keys: list[str], order: list[str], count: int
) -> DataFrame | None:
    """Assign each row a `_slice` index within its key, or return None if there are no hot keys."""
    if count <= slice_rows(rows):
        return None
    key, sort_key = F.struct(*keys), F.struct(*order)
    boundaries, max_boundary_count = checkpoint_and_measure(
        _sample_slice_boundaries(
            rows.select(key.alias("_key"), sort_key.alias("place")), count
        ),
        F.max(F.size("_cuts")),
    )
    if not max_boundary_count:
        return None

    with_sort_key = rows.withColumn("_place", sort_key)
    with_boundaries = with_sort_key.join(
        F.broadcast(boundaries), key == F.col("_key"), "left"
    )
    is_boundary = F.get("_cuts", F.col("_passed") - 1)["_row"].eqNullSafe(F.col("_row"))
    return with_upper_bound_index(
        with_boundaries, "_passed", "_cuts", "_place", max_boundary_count
    ).select(
        *rows.columns,
        F.isnotnull("_cuts").alias("_is_hot"),
        is_boundary.alias("_is_cut"),
        (F.col("_passed") - is_boundary.cast("int")).alias("_slice"),
    )


def _sample_slice_boundaries(sort_keys: DataFrame, count: int) -> DataFrame:
    """Sample the sorted, inclusive upper bounds (`_cuts`) of the slices of each hot key.

    Sampling affects only how balanced the slices are, never the result of the scan.
    """
    sample_size = min(count // slice_rows(sort_keys), MAX_CUTS) * SAMPLES_PER_BOUNDARY
    sorted_samples = F.sort_array(F.collect_list("place"))
    boundaries = F.filter(
        sorted_samples, lambda _, i: (i > 0) & (i % SAMPLES_PER_BOUNDARY == 0)
    )
    return (
        sort_keys.sample(min(1.0, sample_size / count), seed=0)
        .groupBy("_key")
        .agg(boundaries.alias("_cuts"))
        .where(F.size("_cuts") > 0)
    )


def _compute_slice_carries(
    sliced: DataFrame,
    keys: list[str],
    order: list[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per slice with the values carried in from other slices of the same key."""
    sort_key = F.struct(*order)
    is_boundary = F.col("_is_cut")
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            measure.summary(sort_key, is_boundary).alias(f"_{name}")
            for name, measure in measures.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = (
        measure.carry(F.col(f"_{name}"), slice_window).alias(f"_carry_{name}")
        for name, measure in measures.items()
    )
    return checkpoint(
        summaries.select(F.struct(*keys, "_slice").alias("_piece"), *carry_cols)
    )


def sort_and_number(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort by `order` and prepend `position`, a consecutive 1-based row number.

    Each partition offsets its local row numbers by the total size of the preceding partitions,
    so the sort is the only shuffle and just one count per partition is collected to the driver.
    """
    partition_id = F.shiftright("_row", _ROW_BITS).cast("int")
    sorted_rows, max_partition_id = checkpoint_and_measure(
        rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()),
        F.max(partition_id),
    )
    partition_sizes = (
        dict(sorted_rows.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max_partition_id)), initial=1
    )
    offset = F.get(F.expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    position = offset + F.col("_row") % (1 << _ROW_BITS)
    return sorted_rows.select(position.alias("position"), *rows.columns)
