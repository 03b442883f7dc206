"""Recommended actions for all projected shortages, combined into a single plan.

The plan is advisory and cannot create or change orders. For units that would miss their due date,
remedies are tried in order of increasing customer impact:

1. `rush`: ask the supplier to expedite the covering purchase, as far as the lead time allows.
2. `substitute`: offer surplus stock of another variant of the product.
3. `rush_and_postpone`: expedite the purchase and agree a later date, with a shorter delay.
4. `postpone`: reschedule to the purchase's expected delivery date.
5. `escalate`: refer to a buyer, because no dated supply is available.

Expediting a purchase does not affect other orders, but surplus stock is limited. A substitute also
frees the supply its order would have used, so an item's n-th substitute avoids one late unit on
every day with a shortfall of at least n units. Surplus is pooled across a product's variants and
allocated where it saves the most days. This minimizes undated units first, then total days of
delay, and never offers a substitute when the ordered item can arrive on time.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import clamp_non_negative, lead_time_days, total
from stockwright.functions.text import extract_product
from stockwright.operators import ledger, pegging
from stockwright.operators.daily import item_day_window, cumulative_window
from stockwright.operators.joins import join_summary, union_all
from stockwright.operators.matching import match_supply_to_demand
from stockwright.operators.scan import RunningSum, Total, scan
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.session import checkpoint
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL

# Sentinel duration in days for a shortage that is never resolved; exceeds any finite shortage.
_UNBOUNDED = 1 << 40
_LINE_KEY = ["order_type", "order_line_id"]


def shortage_advice(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per sales line, remedy and supply source. Purchases are always in units."""
    items = data.stock_items.select(
        ITEM_ID_COL,
        extract_product(forms.present("stock_item_name")).alias("product"),
        lead_time_days(),
    )
    lines = checkpoint(
        pegging.build_supply_and_demand(data, replace(policy, in_units=True)).join(
            items, ITEM_ID_COL
        )
    )
    day_offset = clamp_non_negative(F.datediff("day", F.lit(policy.today)))
    variants = lines.where(F.isnotnull("product")).withColumn(
        "day", F.when(F.isnotnull("day"), day_offset)
    )
    surplus = checkpoint(_compute_surplus_stock(variants))
    substituted_sales = checkpoint(
        _select_substituted_sales(
            lines, _plan_daily_substitutions(variants, surplus), policy.today
        )
    )

    remaining_lines = lines.join(
        substituted_sales.select(*_LINE_KEY, "swapped"), _LINE_KEY, "left"
    ).withColumn("units", F.col("units") - F.zeroifnull("swapped"))
    backorders = (
        pegging.peg_lines(remaining_lines.where("units > 0"))
        .where(pegging.is_exposed())
        .join(items, ITEM_ID_COL)
    )
    return _with_names(
        union_all(
            [
                _assign_substitutes(substituted_sales, surplus),
                _build_backorder_remedies(backorders, policy.today),
            ]
        ),
        data,
    )


def _compute_daily_shortfall(lines: DataFrame, day: Column) -> DataFrame:
    """Compute the cumulative shortfall (`lack`) per item and day, ignoring undated supply."""
    sign = F.when(ledger.is_type(ledger.SALES), 1).otherwise(-1)
    return (
        lines.where(day.isNotNull())
        .groupBy(ITEM_ID_COL, "product", day.alias("day"))
        .agg(
            F.sum(sign * F.col("units")).alias("lack"),
            total(F.when(ledger.is_type(ledger.ON_HAND), F.col("units"))).alias(
                "on_hand"
            ),
        )
        .withColumn("lack", F.sum("lack").over(cumulative_window()))
    )


def _compute_surplus_stock(variants: DataFrame) -> DataFrame:
    """Compute the on-hand units (`spare`) that each item never needs, even without expediting."""
    return (
        _compute_daily_shortfall(variants, F.col("day"))
        .groupBy(ITEM_ID_COL, "product")
        .agg(F.least(F.sum("on_hand"), -F.max("lack")).alias("spare"))
        .where("spare > 0")
    )


def _plan_daily_substitutions(variants: DataFrame, surplus: DataFrame) -> DataFrame:
    """Compute the units to substitute per item and due day, given as an offset from today."""
    can_rush = ledger.is_type(ledger.PURCHASE) & (F.col("lead_time_days") >= 0)
    shortfalls = checkpoint(
        _compute_daily_shortfall(
            variants, F.least("day", F.when(can_rush, F.col("lead_time_days")))
        )
        .withColumn(
            "days",
            F.coalesce(
                F.lead("day").over(item_day_window()) - F.col("day"), F.lit(_UNBOUNDED)
            ),
        )
        .where("lack > 0")
    )
    # A band holds the units between two consecutive shortfall levels; each saves equally many days.
    shortfall_desc_window = Window.partitionBy(ITEM_ID_COL).orderBy(
        F.desc("lack"), "day"
    )
    bands = shortfalls.select(
        ITEM_ID_COL,
        "product",
        (F.col("lack") - F.lead("lack", 1, 0).over(shortfall_desc_window)).alias(
            "units"
        ),
        (-F.sum("days").over(shortfall_desc_window)).alias("turn"),
    )
    prioritized_bands = scan(
        union_all([bands.where("units > 0"), surplus]),
        ["product"],
        ["turn", ITEM_ID_COL],
        asked=RunningSum("units"),
        pool=Total("spare"),
    )
    unmet_units = clamp_non_negative(F.col("asked") - F.col("pool"))
    allocations = prioritized_bands.groupBy(ITEM_ID_COL).agg(
        F.sum(clamp_non_negative(F.col("units") - unmet_units)).alias("granted")
    )
    return (
        shortfalls.join(allocations, ITEM_ID_COL)
        .withColumn(
            "so_far", F.least("granted", F.max("lack").over(cumulative_window()))
        )
        .withColumn(
            "swaps", F.col("so_far") - F.lag("so_far", 1, 0).over(item_day_window())
        )
        .where("swaps > 0")
        .select(ITEM_ID_COL, "day", "swaps")
    )


def _select_substituted_sales(
    lines: DataFrame, substitutions: DataFrame, today: date
) -> DataFrame:
    """Return sales lines with `swapped` units, taking the highest line IDs per item and day."""
    dated_substitutions = substitutions.withColumn(
        "day", F.date_add(F.lit(today), "day")
    )
    sales = scan(
        join_summary(
            lines.where(ledger.is_type(ledger.SALES)),
            dated_substitutions,
            [ITEM_ID_COL, "day"],
        ),
        [ITEM_ID_COL, "day"],
        ["order_line_id"],
        so_far=RunningSum("units"),
        due=Total("units"),
    )
    remaining_substitutes = F.col("swaps") - (F.col("due") - F.col("so_far"))
    return sales.withColumn("swapped", F.least("units", remaining_substitutes)).where(
        "swapped > 0"
    )


def _assign_substitutes(substituted_sales: DataFrame, surplus: DataFrame) -> DataFrame:
    """Assign a variant to each substituted unit, using the largest surplus first."""
    demand = substituted_sales.withColumns(
        {"is_demand": F.lit(True), "units": F.col("swapped")}
    )
    supply = surplus.selectExpr(
        "*", "false AS is_demand", "spare AS units", "-spare AS turn"
    )
    line = F.struct(
        ITEM_ID_COL, "order_id", "order_line_id", F.col("day").alias("due_date")
    )
    supply_and_demand = union_all([demand, supply]).withColumn("line", line)
    return match_supply_to_demand(
        supply_and_demand, "product", ["turn", ITEM_ID_COL, "day", "order_line_id"]
    ).select(
        "demand.*",
        "units",
        F.lit("substitute").alias("action"),
        F.col("demand.due_date").alias("ship_date"),
        F.col("supply")[ITEM_ID_COL].alias("substitute_id"),
    )


def _build_backorder_remedies(backorders: DataFrame, today: date) -> DataFrame:
    """Choose an action and ship date for units still late after substitution has freed supply."""
    # Treat an undated purchase as arriving on date.max, so any earlier date is an improvement.
    days_to_supply = F.datediff(
        F.coalesce("supply_date", F.lit(date.max)), F.lit(today)
    )
    can_rush = (F.col("source") == ledger.PURCHASE) & F.col("lead_time_days").between(
        0, days_to_supply - 1
    )
    rush_date = F.when(
        can_rush, F.greatest(F.date_add(F.lit(today), "lead_time_days"), "due_date")
    )
    action = (
        F.when(rush_date == F.col("due_date"), "rush")
        .when(can_rush, "rush_and_postpone")
        .when(F.isnotnull("supply_date"), "postpone")
        .otherwise("escalate")
    )
    return backorders.withColumns(
        {"action": action, "ship_date": F.coalesce(rush_date, "supply_date")}
    )


def _with_names(remedies: DataFrame, data: Dataset) -> DataFrame:
    """Add item and customer names, plus the supplier name for units covered by a purchase."""
    item_names = data.stock_items.select(ITEM_ID_COL, "stock_item_name")
    order_suppliers = data.purchase_orders.select("purchase_order_id", "supplier_id")
    return (
        remedies.join(data.sales_orders.select("order_id", "customer_id"), "order_id")
        .join(order_suppliers, "purchase_order_id", "left")
        .join(data.sales_customers, "customer_id", "left")
        .join(data.purchasing_suppliers, "supplier_id", "left")
        .join(item_names, ITEM_ID_COL)
        .join(
            item_names.toDF("substitute_id", "substitute_name"), "substitute_id", "left"
        )
        .select(
            "order_id",
            "order_line_id",
            "customer_id",
            "customer_name",
            ITEM_ID_COL,
            "stock_item_name",
            "due_date",
            "action",
            "units",
            "ship_date",
            F.datediff("ship_date", "due_date").alias("days_late"),
            "substitute_id",
            "substitute_name",
            "purchase_order_id",
            "purchase_order_line_id",
            "supplier_id",
            "supplier_name",
            F.col("supply_date").alias("expected_delivery_date"),
        )
    )
