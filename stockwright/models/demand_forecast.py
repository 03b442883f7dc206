"""Forecast weekly demand with a single regression model shared by all items."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.quantities import clamp_non_negative, total
from stockwright.models.linear import feature_vector, linear_score
from stockwright.session import checkpoint
from stockwright.sources.layout import ITEM_ID_COL

# Lookback windows for the mean demand features, as week offsets from the forecast origin.
RATE_WINDOWS = {
    "last_month": (-4, -1),
    "last_two_months": (-8, -1),
    "last_half_year": (-26, -1),
    "last_year": (-52, -1),
    "same_season": (-54, -45),
}
# Lower bound on item age, so that one recent issue does not inflate a new item's weekly rate.
MIN_AGE_WEEKS = 4


def forecast_demand(
    issues: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return weekly forecast and actual units over the horizon for items issued before `first_week`.

    Demand is too sparse to fit one model per item. Instead, training examples use a rolling origin
    that steps back by `horizon_weeks` to each item's first issue, and a single regression learns
    to weight an item's recent, long-term and seasonal demand rates. If no item has enough history
    for a training example, the forecast falls back to the last month's rate.
    """
    examples = checkpoint(_build_examples(issues, first_week, horizon_weeks))
    features = [F.col(name) for name in RATE_WINDOWS]
    training_data = examples.where("origin < 0").select(
        feature_vector(features),
        (
            F.aggregate("actual", F.lit(0.0), lambda acc, x: acc + x) / horizon_weeks
        ).alias("label"),
        # Demand variance grows with volume; without weights, best sellers would dominate the fit.
        (1 / (1 + F.col("last_year"))).alias("weight"),
    )
    forecast = F.col("last_month")
    if not training_data.isEmpty():
        regression = LinearRegression(
            weightCol="weight", regParam=0.01, solver="normal"
        )
        forecast = clamp_non_negative(
            linear_score(regression.fit(training_data), features)
        )
    return (
        examples.where("origin = 0")
        .select(ITEM_ID_COL, forecast.alias("forecast_units"), F.posexplode("actual"))
        .select(
            ITEM_ID_COL,
            F.date_add(F.lit(first_week), F.col("pos") * 7).alias("week_start"),
            "forecast_units",
            F.col("col").alias("actual_units"),
        )
    )


def _build_examples(
    issues: DataFrame, first_week: date, horizon_weeks: int
) -> DataFrame:
    """Build past demand rates and `actual` units over the horizon for each item and `origin` week."""
    week = F.floor(F.datediff("day", F.lit(first_week)) / 7)
    origins = F.explode(
        F.sequence(F.lit(0), F.col("launch") + 1, F.lit(-horizon_weeks))
    )
    offset = F.col("week") - F.col("origin")

    def sum_units_between(start: int, end: int) -> Column:
        return total(F.when(offset.between(start, end), F.col("units")))

    def compute_rate(start: int, end: int) -> Column:
        """Return mean weekly demand in the window, or since the first issue if history is too short."""
        age_weeks = F.greatest(-F.min(offset), F.lit(MIN_AGE_WEEKS))
        lifetime_rate = total(F.when(offset < 0, F.col("units"))) / age_weeks
        window_rate = sum_units_between(start, end) / (end - start + 1)
        return F.when(F.min(offset) <= start, window_rate).otherwise(lifetime_rate)

    return (
        issues.groupBy(ITEM_ID_COL, week.alias("week"))
        .agg(F.sum("units").alias("units"))
        .withColumn("launch", F.min("week").over(Window.partitionBy(ITEM_ID_COL)))
        .where("launch < 0")
        .withColumn("origin", origins)
        .groupBy(ITEM_ID_COL, "origin")
        .agg(
            *(
                compute_rate(*bounds).alias(name)
                for name, bounds in RATE_WINDOWS.items()
            ),
            F.array(
                *(sum_units_between(step, step) for step in range(horizon_weeks))
            ).alias("actual"),
        )
    )
