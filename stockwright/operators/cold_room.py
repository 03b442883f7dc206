"""Cold room temperature excursions and sliding window aggregates."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import filter_by_keys
from stockwright.operators.scan import LastNonNull, Lag, scan
from stockwright.session import checkpoint
from stockwright.sources.layout import COLD_ROOM_READINGS

SENSOR = "sensor_number"
MAX_TEMPERATURE = Decimal("5.00")
WINDOW_LENGTH = timedelta(minutes=15)
WINDOW_SLIDE = timedelta(minutes=5)
STEPS_PER_WINDOW = WINDOW_LENGTH // WINDOW_SLIDE


def readings(records: DataFrame) -> DataFrame:
    """Parse sensor, `recorded_at` and `temperature`. Drops invalid rows but keeps duplicates."""
    return (
        COLD_ROOM_READINGS.read(records)
        .select(
            F.col("cold_room_sensor_number").cast("int").alias(SENSOR),
            F.col("recorded_when").alias("recorded_at"),
            "temperature",
        )
        .dropna()
    )


def excursions(
    readings: DataFrame,
    limit: Decimal = MAX_TEMPERATURE,
    max_gap: timedelta = timedelta(seconds=300),
) -> DataFrame:
    """Group each sensor's consecutive readings above `limit` into excursions.

    An excursion ends on a reading at or below the limit, or a gap longer than `max_gap`.
    """
    deduplicated = readings.groupBy(SENSOR, "recorded_at").agg(
        F.max("temperature").alias("temperature")
    )
    with_previous = scan(
        deduplicated,
        [SENSOR],
        ["recorded_at"],
        time_before=Lag("recorded_at"),
        temperature_before=Lag("temperature"),
    )
    gap_micros = F.unix_micros("recorded_at") - F.unix_micros("time_before")
    continues_excursion = (F.col("temperature_before") > limit) & (
        gap_micros <= max_gap // timedelta(microseconds=1)
    )
    above_limit = with_previous.where(F.col("temperature") > limit).select(
        *deduplicated.columns,
        F.when(continues_excursion, None)
        .otherwise(F.col("recorded_at"))
        .alias("start"),
    )
    return (
        scan(above_limit, [SENSOR], ["recorded_at"], started_at=LastNonNull("start"))
        .groupBy(SENSOR, "started_at")
        .agg(
            F.max("recorded_at").alias("ended_at"),
            F.count("*").alias("reading_count"),
            F.max("temperature").alias("peak_temperature"),
        )
    )


def sliding_windows(readings: DataFrame, limit: Decimal = MAX_TEMPERATURE) -> DataFrame:
    """Aggregate distinct readings per sensor and sliding window. The alarm uses the exact mean.

    Readings are pre-aggregated per slide interval, so only the partial aggregates are replicated
    across overlapping windows.
    """
    step_aggregates = (
        readings.distinct()
        .groupBy(SENSOR, _step())
        .agg(
            F.count("*").alias("count"),
            F.sum("temperature").alias("sum"),
            F.max("temperature").alias("max"),
        )
    )
    reading_count = F.sum("count")
    temperature_sum = F.sum("sum")
    return (
        step_aggregates.withColumn("step", _explode_window_steps(later=0))
        .groupBy(SENSOR, _step_to_window_start())
        .agg(
            reading_count.alias("reading_count"),
            (temperature_sum.cast("double") / reading_count).alias("mean_temperature"),
            F.max("max").alias("max_temperature"),
            (temperature_sum > reading_count * limit).alias("alarm"),
        )
    )


def windows_touched_by(new: DataFrame, readings: DataFrame) -> DataFrame:
    """Recompute only the sliding windows of `readings` that contain a reading from `new`.

    A reading that arrives months late recomputes its own three windows, not all those in between.
    """
    new_steps = checkpoint(new.select(SENSOR, _step()).distinct())
    required_steps = new_steps.withColumn(
        "step", _explode_window_steps(later=STEPS_PER_WINDOW - 1)
    )
    affected_windows = new_steps.withColumn(
        "step", _explode_window_steps(later=0)
    ).select(SENSOR, _step_to_window_start())
    required_readings = filter_by_keys(
        readings.withColumn("step", _step()), required_steps
    ).drop("step")
    return sliding_windows(required_readings).join(
        affected_windows, affected_windows.columns, "semi"
    )


def _step() -> Column:
    """Return the index of a reading's WINDOW_SLIDE interval, counted from the Unix epoch."""
    return F.floor(F.unix_seconds("recorded_at") / WINDOW_SLIDE.seconds).alias("step")


def _explode_window_steps(later: int) -> Column:
    """Explode into the start step of each window containing `step`, plus the next `later` steps."""
    return F.explode(
        F.sequence(F.col("step") - (STEPS_PER_WINDOW - 1), F.col("step") + later)
    )


def _step_to_window_start() -> Column:
    return F.timestamp_seconds(F.col("step") * WINDOW_SLIDE.seconds).alias(
        "window_start"
    )
