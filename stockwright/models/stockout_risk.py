"""Short-term stockout probability model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import total
from stockwright.models.linear import feature_vector, linear_score
from stockwright.session import checkpoint
from stockwright.sources.layout import ITEM_ID_COL

OUTFLOW_WINDOW_DAYS = (28, 91, 364)


def stockout_risk(
    history: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    training_snapshots: int = 10,
) -> DataFrame:
    """Return the predicted stockout `risk` and actual outcome for each item in stock at `cutoff`.

    Trains a logistic regression on `training_snapshots` snapshots of all items, spaced one horizon
    apart and old enough for their labels to be known by the cutoff. Fitting requires both classes;
    otherwise the risk falls back to outflow / (outflow + balance), based on recent outflow.
    """
    snapshot_dates = [
        cutoff - timedelta(horizon_days * n) for n in range(training_snapshots + 1)
    ]
    snapshots = checkpoint(_snapshots(history, snapshot_dates, horizon_days))
    balance = F.col("balance")
    expected_outflow = F.col("out_91") * horizon_days / 91
    risk = expected_outflow / (expected_outflow + balance)
    features = [
        risk,
        F.log(balance),
        F.col("largest_out") / (F.col("largest_out") + balance),
        *(F.log1p(f"out_{days}") for days in OUTFLOW_WINDOW_DAYS),
        F.log1p("selling_days"),
        F.log1p("empty_days"),
    ]
    past_snapshots = snapshots.where(F.col("origin") < cutoff)
    class_counts = past_snapshots.select(
        F.count_if("ran_out"), F.count_if(~F.col("ran_out"))
    ).first()
    if all(class_counts):
        label = F.col("ran_out").cast("int").alias("label")
        training_data = past_snapshots.select(feature_vector(features), label)
        model = LogisticRegression(regParam=0.001, maxIter=30).fit(training_data)
        risk = 1 / (1 + F.exp(-linear_score(model, features)))
    return snapshots.where(F.col("origin") == cutoff).select(
        ITEM_ID_COL, "balance", risk.alias("risk"), "ran_out"
    )


def _snapshots(
    history: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the `ran_out` label per in-stock item and `origin` date."""
    age_days = F.datediff("origin", "day")
    units_out = F.col("units_out")
    is_out_of_stock = F.col("closing_balance") <= 0

    def within_last(days: int) -> Column:
        return age_days.between(0, days - 1)

    in_last_year = within_last(max(OUTFLOW_WINDOW_DAYS))
    return (
        history.withColumn("origin", F.explode(F.lit(snapshot_dates)))
        .groupBy(ITEM_ID_COL, "origin")
        .agg(
            F.sum(F.when(age_days >= 0, F.col("units_in") - units_out)).alias(
                "balance"
            ),
            *(
                total(F.when(within_last(n), units_out)).alias(f"out_{n}")
                for n in OUTFLOW_WINDOW_DAYS
            ),
            F.zeroifnull(F.max(F.when(in_last_year, units_out))).alias("largest_out"),
            F.count_if(in_last_year & (units_out > 0)).alias("selling_days"),
            F.count_if(in_last_year & is_out_of_stock).alias("empty_days"),
            F.bool_or(age_days.between(-horizon_days, -1) & is_out_of_stock).alias(
                "ran_out"
            ),
        )
        .where("balance > 0")
    )
