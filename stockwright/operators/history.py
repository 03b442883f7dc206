"""Historical stock levels, reconstructed from movements and reconciled against holdings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import (
    clamp_non_negative,
    total,
    sum_units_in,
    units_out,
)
from stockwright.operators.daily import item_day_window, cumulative_window
from stockwright.operators.movements import get_item_movements
from stockwright.sources.layout import ITEM_ID_COL, STOCK_HOLDINGS, STOCK_MOVEMENTS

# Stock age bands, mapped to their inclusive upper bound in days (None means unbounded).
AGE_BANDS = {
    "units_0_30": 30,
    "units_31_90": 90,
    "units_91_365": 365,
    "units_over_365": None,
}


def balance_history(movements: DataFrame) -> DataFrame:
    """Compute units in, units out and the closing balance for each item and day with a movement."""
    daily_totals = (
        get_item_movements(movements)
        .groupBy(ITEM_ID_COL, "day")
        .agg(sum_units_in(), units_out())
    )
    balance = F.sum(F.col("units_in") - F.col("units_out")).over(cumulative_window())
    return daily_totals.withColumn("closing_balance", balance)


def stockout_spells(history: DataFrame, today: date) -> DataFrame:
    """Find each item's stockout periods: consecutive days, up to today, with a balance <= 0."""
    is_in_stock = F.col("closing_balance") > 0
    valid_until = F.coalesce(
        F.date_sub(F.lead("day").over(item_day_window()), 1), F.lit(today)
    )
    stockout_groups = (
        history.where(F.col("day") <= today)
        .withColumns(
            {
                "until": valid_until,
                "spell": F.count_if(is_in_stock).over(cumulative_window()),
            }
        )
        .where(~is_in_stock)
        .groupBy(ITEM_ID_COL, "spell")
    )
    start_date = F.min("day")
    end_date = F.max("until")
    return stockout_groups.agg(
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        (F.datediff(end_date, start_date) + 1).alias("days"),
        F.min("closing_balance").alias("lowest_balance"),
        (end_date == today).alias("ongoing"),
    ).drop("spell")


def turnover(movements: DataFrame, today: date, lookback_days: int = 365) -> DataFrame:
    """Compute each item's inventory turnover over the last `lookback_days` days.

    Turnover is the units issued to customers divided by the mean stock. Negative balances count as
    zero. Each balance is weighted by its duration in days, which avoids generating rows for days
    without movements. `turns` is null for an item that was never in stock.
    """
    start_date = today - timedelta(lookback_days - 1)
    quantity = F.col("quantity")
    is_issue = (
        F.isnotnull("customer_id") & (quantity < 0) & (F.col("day") >= start_date)
    )
    next_change_date = F.coalesce(
        F.lead("day").over(item_day_window()), F.lit(today + timedelta(1))
    )
    duration_days = F.datediff(next_change_date, F.greatest("day", F.lit(start_date)))
    stock_levels = (
        get_item_movements(movements)
        .where(F.col("day") <= today)
        .groupBy(ITEM_ID_COL, "day")
        .agg(
            F.sum(quantity).alias("net"),
            total(F.when(is_issue, -quantity)).alias("issued"),
        )
        .select(
            ITEM_ID_COL,
            "issued",
            clamp_non_negative(F.sum("net").over(cumulative_window())).alias("stock"),
            clamp_non_negative(duration_days).alias("lasted"),
        )
    )
    stock = F.col("stock")
    mean_stock = F.col("mean_stock")
    return (
        stock_levels.groupBy(ITEM_ID_COL)
        .agg(
            F.sum("issued").alias("issued_units"),
            (F.sum(stock.cast("double") * F.col("lasted")) / lookback_days).alias(
                "mean_stock"
            ),
            total(F.when(stock > 0, F.col("lasted"))).alias("days_in_stock"),
        )
        .withColumn("turns", F.try_divide("issued_units", mean_stock))
    )


def reconcile(movements: DataFrame, holdings: DataFrame) -> DataFrame:
    """Reconcile each item's recorded stock on hand against the sum of its movements."""
    book_quantities = (
        STOCK_MOVEMENTS.read_once(movements.where(F.isnotnull(ITEM_ID_COL)))
        .where(F.isnotnull("quantity"))
        .groupBy(ITEM_ID_COL)
        .agg(F.sum("quantity").alias("book_quantity"))
    )
    difference = F.col("quantity_on_hand") - F.col("book_quantity")
    status = (
        F.when(F.isnull("quantity_on_hand"), "no_holding")
        .when(F.isnull("book_quantity"), "no_movements")
        .when(difference == 0, "match")
        .when(difference > 0, "surplus")
        .otherwise("loss")
    )
    return (
        STOCK_HOLDINGS.read(holdings)
        .select(ITEM_ID_COL, "quantity_on_hand")
        .join(book_quantities, ITEM_ID_COL, "full")
        .withColumns({"difference": difference, "status": status})
    )


def stock_aging(movements: DataFrame, holdings: DataFrame, today: date) -> DataFrame:
    """Split stock on hand into age bands, assuming it consists of the latest inflows (FIFO).

    The units up to a given age are the inflows within that age, capped at the stock on hand. Each
    band is the difference between consecutive cumulative totals, so one sum per band replaces
    iterating over the inflows.
    """
    age_days = F.datediff(F.lit(today), "day")
    quantity = F.col("quantity")
    inflows = get_item_movements(movements.where(forms.integer("quantity") > 0)).where(
        age_days >= 0
    )
    cumulative_inflows = inflows.groupBy(ITEM_ID_COL).agg(
        *(
            F.sum(
                quantity if max_age is None else F.when(age_days <= max_age, quantity)
            ).alias(band)
            for band, max_age in AGE_BANDS.items()
        )
    )
    on_hand = F.col("quantity_on_hand")
    cumulative_units = [
        F.lit(0),
        *(F.least(on_hand, F.zeroifnull(band)) for band in AGE_BANDS),
        on_hand,
    ]
    band_names = [*AGE_BANDS, "units_unexplained"]
    band_cols = [
        (cumulative_units[i + 1] - cumulative_units[i]).alias(name)
        for i, name in enumerate(band_names)
    ]
    positive_holdings = STOCK_HOLDINGS.read(holdings).where(on_hand > 0)
    return positive_holdings.join(cumulative_inflows, ITEM_ID_COL, "left").select(
        ITEM_ID_COL, on_hand, *band_cols
    )
