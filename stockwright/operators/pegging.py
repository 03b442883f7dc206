"""Pegging of sales to stock and purchases, with order fill status and customer exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import clamp_non_negative, total_value
from stockwright.operators import ledger
from stockwright.operators.matching import match_supply_to_demand
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL

UNCOVERED = "UNCOVERED"


def peg_demand(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Peg each item's demand to supply in FIFO order, with one row per sales line and source."""
    return peg_lines(build_supply_and_demand(data, policy))


def build_supply_and_demand(
    data: Dataset, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return distinct stock, purchases and sales of known items with `day` and positive `units`."""
    sign = F.when(ledger.is_type(ledger.SALES), -1).otherwise(1)
    return (
        ledger.stock_changes(data, policy)
        .select(
            ITEM_ID_COL,
            "order_type",
            "order_id",
            "order_line_id",
            F.col("inventory_impact_date").alias("day"),
            (sign * F.col("quantity")).alias("units"),
        )
        .where(F.col("units") > 0)
        .distinct()
        .join(data.stock_items, ITEM_ID_COL, "semi")
    )


def peg_lines(lines: DataFrame) -> DataFrame:
    """Peg rows from `build_supply_and_demand`: stock on hand first, then by day with nulls last."""
    prepared_lines = lines.withColumns(
        {
            "is_demand": ledger.is_type(ledger.SALES),
            "undated": F.isnull("day"),
            "line": F.struct("order_type", "order_id", "order_line_id", "day"),
        }
    )
    demand, supply = F.col("demand"), F.col("supply")
    delay_days = F.datediff(supply["day"], demand["day"])
    return match_supply_to_demand(
        prepared_lines, ITEM_ID_COL, ["order_type", "undated", "day", "order_line_id"]
    ).select(
        demand["order_line_id"].alias("order_line_id"),
        F.coalesce(supply["order_type"], F.lit(UNCOVERED)).alias("source"),
        supply["order_line_id"].alias("purchase_order_line_id"),
        demand["order_id"].alias("order_id"),
        ITEM_ID_COL,
        "units",
        demand["day"].alias("due_date"),
        supply["day"].alias("supply_date"),
        F.when(delay_days.isNotNull(), clamp_non_negative(delay_days)).alias(
            "days_late"
        ),
        supply["order_id"].alias("purchase_order_id"),
    )


def is_exposed() -> Column:
    """Return a predicate matching pegged rows whose supply is late, undated or missing."""
    return F.isnull("days_late") | (F.col("days_late") > 0)


def compute_order_fill_status(pegged: DataFrame, orders: DataFrame) -> DataFrame:
    """Determine whether and when each open order can be shipped in full."""
    line_summary = pegged.groupBy("order_id", "due_date", "order_line_id").agg(
        F.bool_or(F.isnull("supply_date")).alias("unsure"),
        F.max("supply_date").alias("supply_date"),
    )
    order_summary = line_summary.groupBy("order_id", "due_date").agg(
        F.count("*").alias("line_count"),
        F.count_if("unsure").alias("unsure_lines"),
        F.when(~F.bool_or("unsure"), F.max("supply_date")).alias("ready_date"),
    )
    status = (
        F.when(F.isnull("ready_date"), "short")
        .when(F.col("ready_date") > F.col("due_date"), "late")
        .otherwise("on_time")
    )
    return order_summary.join(orders, "order_id").select(
        "order_id",
        "customer_id",
        "due_date",
        "line_count",
        "unsure_lines",
        "ready_date",
        status.alias("status"),
    )


def compute_customer_exposure(
    pegged: DataFrame, lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate each customer's orders, units and sales value that lack on-time supply."""
    prices = (
        lines.where(forms.is_open("picking_completed_when"))
        .select("order_line_id", forms.dec2("unit_price").alias("unit_price"))
        .distinct()
    )
    exposure = (
        pegged.where(is_exposed())
        .join(prices, "order_line_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct(ITEM_ID_COL).alias("item_count"),
            F.sum("units").alias("exposed_units"),
            total_value(F.col("units"), F.col("unit_price")).alias("exposed_value"),
            F.min("due_date").alias("first_due_date"),
        )
    )
    return exposure.join(customers, "customer_id", "left").select(
        "customer_id", "customer_name", *exposure.columns[1:]
    )
