"""Per-item demand statistics derived from historical stock issues."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import clamp_non_negative, lead_time_days
from stockwright.operators.daily import all_days_window, item_day_window
from stockwright.operators.joins import broadcast_if_small, join_summary
from stockwright.operators.movements import MOVEMENT_ID_COL
from stockwright.operators.movements import get_stock_issues as issues_among
from stockwright.operators.quantiles import MEDIAN, compute_exact_quantiles
from stockwright.session import checkpoint
from stockwright.sources.layout import ITEM_ID_COL, STOCK_HOLDINGS

# The standard normal quantile for a service level of 95%.
SERVICE_FACTOR = 1.645


def daily_demand(issues: DataFrame) -> DataFrame:
    """Sum the `units` issued per item and day."""
    return issues.groupBy(ITEM_ID_COL, "day").agg(F.sum("units").alias("units"))


def days_of_cover(
    issues: DataFrame,
    holdings: DataFrame,
    items: DataFrame,
    today: date,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute each holding's days of cover at the sales rate of the last `lookback_days` days."""
    is_recent = F.col("day") > today - timedelta(lookback_days)
    sales_summary = (
        issues.where(F.col("day") <= today)
        .groupBy(ITEM_ID_COL)
        .agg(
            F.sum(F.when(is_recent, F.col("units"))).alias("recent_units"),
            F.max("day").alias("last_issue_date"),
        )
    )
    on_hand = F.col("quantity_on_hand")
    recent_units = F.col("recent_units")
    cover_days = clamp_non_negative(on_hand) * lookback_days / recent_units
    status = (
        F.when(on_hand <= 0, "out")
        .when(recent_units.isNull(), "dead")
        .when(cover_days < F.col("lead_time_days"), "below_lead_time")
        .otherwise("covered")
    )
    return (
        STOCK_HOLDINGS.read(holdings)
        .where(on_hand.isNotNull())
        .join(sales_summary, ITEM_ID_COL, "left")
        .join(items.select(ITEM_ID_COL, lead_time_days()), ITEM_ID_COL, "left")
        .select(
            ITEM_ID_COL,
            on_hand,
            F.zeroifnull(recent_units).alias("recent_units"),
            "last_issue_date",
            cover_days.alias("cover_days"),
            status.alias("status"),
        )
    )


def safety_stock(
    issues: DataFrame,
    items: DataFrame,
    today: date,
    lookback_days: int = 365,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute each item's safety stock and reorder point from daily demand over `lookback_days`.

    Zero-demand days enter the variance as one pooled group and are never materialized as rows.
    """
    in_lookback = F.col("day").between(today - timedelta(lookback_days - 1), today)
    active_days = F.count("*")
    active_mean = F.avg("units")
    sum_of_squares = (
        active_days * F.var_pop("units")
        + active_days
        * (lookback_days - active_days)
        / lookback_days
        * active_mean
        * active_mean
    )
    moments = (
        daily_demand(issues.where(in_lookback))
        .groupBy(ITEM_ID_COL)
        .agg(
            (F.sum("units") / lookback_days).alias("mean"),
            F.sqrt(sum_of_squares / (lookback_days - 1)).alias("sd"),
        )
    )
    lead_time = F.col("lead_time_days")
    mean = F.zeroifnull("mean")
    sd = F.zeroifnull("sd")
    safety_units = service_factor * sd * F.sqrt(lead_time)
    return (
        items.select(ITEM_ID_COL, lead_time_days())
        .where(lead_time >= 0)
        .join(moments, ITEM_ID_COL, "left")
        .select(
            ITEM_ID_COL,
            lead_time,
            mean.alias("mean_demand"),
            sd.alias("sd_demand"),
            safety_units.alias("safety_units"),
            (mean * lead_time + safety_units).alias("reorder_point"),
        )
    )


def smooth_demand(issues: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate intermittent demand with Croston's method, smoothing sizes and intervals separately.

    Exponential smoothing is a weighted sum, so it is computed as an aggregate without a recurrence.
    """
    daily_df = daily_demand(issues).withColumns(
        {
            "place": F.row_number().over(item_day_window()),
            "days": F.count("*").over(all_days_window()),
            "gap": F.datediff("day", F.lag("day").over(item_day_window())),
        }
    )

    def smooth_column(value_col: str, first_row_number: int) -> Column:
        weight = F.when(F.col("place") == first_row_number, 1.0).otherwise(alpha)
        return F.sum(
            weight * F.pow(1 - alpha, F.col("days") - F.col("place")) * F.col(value_col)
        )

    return (
        daily_df.where(F.col("days") >= 2)
        .groupBy(ITEM_ID_COL)
        .agg(
            F.count("*").alias("demand_days"),
            smooth_column("units", first_row_number=1).alias("smoothed_units"),
            smooth_column("gap", first_row_number=2).alias("smoothed_gap"),
        )
        .withColumn("daily_rate", F.col("smoothed_units") / F.col("smoothed_gap"))
    )


def unusual_issues(
    movements: DataFrame, min_issues: int = 10, mad_multiplier: int = 8
) -> DataFrame:
    """Return issues more than `mad_multiplier` median absolute deviations above the item's median.

    Both medians are exact and computed from counts per item and quantity. The second pass over the
    movements filters on quantity first, so only the few candidate outliers need date parsing and
    deduplication.
    """
    quantity_counts = checkpoint(
        issues_among(movements).groupBy(ITEM_ID_COL, "units").count()
    )
    medians = (
        compute_exact_quantiles(
            quantity_counts, [ITEM_ID_COL], "units", median_units=MEDIAN
        )
        .where(F.col("count") >= min_issues)
        .drop("count")
    )
    deviation = F.abs(F.col("units") - F.col("median_units"))
    deviations = join_summary(quantity_counts, medians, ITEM_ID_COL).withColumn(
        "deviation", deviation
    )
    item_stats = broadcast_if_small(
        compute_exact_quantiles(
            deviations, [ITEM_ID_COL, "median_units"], "deviation", spread=MEDIAN
        )
    )
    threshold = F.col("median_units") + mad_multiplier * F.greatest("spread", F.lit(1))
    candidates = movements.join(item_stats, ITEM_ID_COL).where(
        -forms.integer("quantity") > threshold
    )
    return (
        issues_among(candidates)
        .join(item_stats, ITEM_ID_COL)
        .select(
            MOVEMENT_ID_COL,
            ITEM_ID_COL,
            "occurred_at",
            "units",
            "median_units",
            "spread",
        )
    )
