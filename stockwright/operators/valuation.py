"""Inventory valuation and costing of stock issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import clamp_non_negative, pack_size, total_value
from stockwright.operators.daily import (
    preceding_days_window,
    join_as_of,
    with_recurrence,
)
from stockwright.operators.joins import join_summary, union_all
from stockwright.operators.movements import MOVEMENT_ID_COL, get_item_movements
from stockwright.partitioning import repartition_by_row_count
from stockwright.sources.layout import ITEM_ID_COL, PURCHASE_LINES, STOCK_HOLDINGS

PRICE_COL = "expected_unit_price_per_outer"
STOCK_GROUP_ID_COL = "stock_group_id"


def compute_issue_costs(
    issues: DataFrame, purchase_lines: DataFrame, items: DataFrame
) -> DataFrame:
    """Cost each issue at the price of its item's latest receipt as of the issue date.

    Ties between receipts on the same day are broken by the highest line ID.
    """
    line_id_col = PURCHASE_LINES.key
    receipt_struct = F.struct(
        line_id_col, PRICE_COL, F.coalesce("pack", F.lit(1)).alias("pack")
    )
    daily_prices = (
        PURCHASE_LINES.read(purchase_lines)
        .dropna(subset=[ITEM_ID_COL, PRICE_COL, "last_receipt_date"])
        .groupBy(ITEM_ID_COL, F.col("last_receipt_date").alias("day"))
        .agg(
            F.max(line_id_col).alias(line_id_col),
            F.max_by(PRICE_COL, line_id_col).alias(PRICE_COL),
        )
        .join(items.select(ITEM_ID_COL, pack_size().alias("pack")), ITEM_ID_COL, "left")
        .select(ITEM_ID_COL, "day", receipt_struct.alias("latest"))
    )
    latest_receipt = F.col("latest")
    return join_as_of(issues, daily_prices, "latest").select(
        MOVEMENT_ID_COL,
        ITEM_ID_COL,
        F.col("day").alias("issue_date"),
        "units",
        latest_receipt[line_id_col].alias(line_id_col),
        latest_receipt[PRICE_COL].alias("price_per_outer"),
        (
            (F.col("units") * latest_receipt[PRICE_COL]).cast("double")
            / latest_receipt["pack"]
        ).alias("cost"),
    )


def moving_average_cost(
    purchase_lines: DataFrame, movements: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute each item's moving average unit cost per receipt date, weighted by opening stock."""
    outers = F.col("received_outers")
    price = F.col(PRICE_COL)
    line_count = purchase_lines.count()
    receipts = (
        PURCHASE_LINES.read_once(purchase_lines, line_count)
        .where(F.isnotnull("last_receipt_date") & (outers > 0) & (price > 0))
        .select(ITEM_ID_COL, F.col("last_receipt_date").alias("day"), outers, price)
    )
    stock_events = union_all(
        [receipts, get_item_movements(movements).select(ITEM_ID_COL, "day", "quantity")]
    )
    row_count = line_count + movements.count()
    daily_totals = (
        repartition_by_row_count(stock_events, row_count, ITEM_ID_COL, "day")
        .groupBy(ITEM_ID_COL, "day")
        .agg(
            F.sum("quantity").alias("moved"),
            F.sum(outers).alias("outers"),
            total_value(outers, price).cast("double").alias("value"),
        )
    )
    daily_receipts = (
        repartition_by_row_count(daily_totals, row_count, ITEM_ID_COL)
        .withColumn(
            "stock_before",
            clamp_non_negative(F.sum("moved").over(preceding_days_window())),
        )
        .where(F.isnotnull("outers"))
        .join(items.select(ITEM_ID_COL, pack_size().alias("pack")), ITEM_ID_COL)
        .withColumn("received_units", F.col("outers") * F.col("pack"))
        .select(ITEM_ID_COL, "day", "received_units", "stock_before", "value")
    )

    def update_average_cost(previous_cost: Column, receipt: Column) -> Column:
        opening_stock = F.when(previous_cost.isNull(), 0).otherwise(
            receipt["stock_before"]
        )
        return (opening_stock * F.zeroifnull(previous_cost) + receipt["value"]) / (
            opening_stock + receipt["received_units"]
        )

    initial_cost = F.lit(None).cast("double")
    return (
        with_recurrence(
            daily_receipts, "average_cost", initial_cost, update_average_cost
        )
        .withColumnRenamed("day", "receipt_date")
        .drop("value")
    )


def compute_stock_value_by_group(
    holdings: DataFrame, memberships: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute stock value per group, both in full and split evenly across each item's groups."""
    on_hand = F.col("quantity_on_hand")
    price = F.col("last_cost_price")
    item_groups = (
        memberships.select(ITEM_ID_COL, STOCK_GROUP_ID_COL).dropna().distinct()
    )
    priced_holdings = (
        STOCK_HOLDINGS.read(holdings)
        .where((on_hand > 0) & (price > 0))
        .select(ITEM_ID_COL, on_hand, price)
        .join(item_groups.groupBy(ITEM_ID_COL).count(), ITEM_ID_COL, "left")
    )
    allocated_value = (on_hand * price).cast("double") / F.coalesce("count", F.lit(1))
    grouped_holdings = join_summary(item_groups, priced_holdings, ITEM_ID_COL)
    ungrouped_holdings = priced_holdings.where(F.isnull("count"))
    totals = (
        union_all([grouped_holdings, ungrouped_holdings])
        .groupBy(STOCK_GROUP_ID_COL)
        .agg(
            F.count("*").alias("item_count"),
            total_value(on_hand, price).alias("stock_value"),
            F.sum(allocated_value).alias("shared_value"),
        )
    )
    return totals.join(groups, STOCK_GROUP_ID_COL, "left").select(
        STOCK_GROUP_ID_COL, "stock_group_name", *totals.columns[1:]
    )
