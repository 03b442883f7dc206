"""Daily ledger projections: stock levels, shortages, available-to-promise and replenishment."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.dates import date_range
from stockwright.functions.quantities import (
    clamp_non_negative,
    ceil_div,
    lead_time_days,
    pack_size,
    total,
)
from stockwright.operators import ledger
from stockwright.operators.daily import (
    all_days_window,
    item_day_window,
    preceding_days_window,
    cumulative_window,
    with_recurrence,
)
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL


def aggregate_daily_flows(changes: DataFrame, policy: Policy) -> DataFrame:
    """Sum stock changes per item and day, assigning undated and overdue changes to today."""
    is_sale = ledger.is_type(ledger.SALES)
    day = F.greatest("inventory_impact_date", F.lit(policy.today))
    return changes.groupBy(ITEM_ID_COL, day.alias("day")).agg(
        total(F.when(~is_sale, F.col("quantity"))).alias("inflow"),
        total(F.when(is_sale, -F.col("quantity"))).alias("outflow"),
        F.bool_or(ledger.needs_attention(policy)).alias("needs_attention"),
    )


def with_balances(flows: DataFrame, items: DataFrame) -> DataFrame:
    """Filter daily flows to the ledger's items and add `net_quantity` and the closing `balance`."""
    net_quantity = F.col("inflow") - F.col("outflow")
    return (
        flows.join(items, ITEM_ID_COL, "semi")
        .withColumns(
            {
                "net_quantity": net_quantity,
                "balance": F.sum(net_quantity).over(cumulative_window()),
                "needs_attention": F.bool_or("needs_attention").over(all_days_window()),
            }
        )
        .where("needs_attention")
        .drop("needs_attention")
    )


def compute_daily_balances(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the flows and closing balance for each item and day with a ledger entry."""
    return with_balances(
        aggregate_daily_flows(ledger.stock_changes(data, policy), policy),
        data.stock_items,
    )


def find_first_shortage(balances: DataFrame) -> DataFrame:
    """Return each short item's first shortage and recovery dates, and lowest and final balances."""
    is_short = F.col("balance") < 0
    is_recovered = F.col("was_short") & ~is_short
    flagged_balances = balances.withColumns(
        {
            "was_short": F.bool_or(is_short).over(cumulative_window()),
            "is_lowest": F.col("balance") == F.min("balance").over(all_days_window()),
        }
    )
    return (
        flagged_balances.groupBy(ITEM_ID_COL)
        .agg(
            F.min(F.when(is_short, F.col("day"))).alias("first_short_date"),
            F.min(F.when(is_recovered, F.col("day"))).alias("recovery_date"),
            F.min("balance").alias("lowest_balance"),
            F.min(F.when(F.col("is_lowest"), F.col("day"))).alias("lowest_date"),
            F.sum("net_quantity").alias("final_balance"),
        )
        .where(F.isnotnull("first_short_date"))
    )


def find_shortages_from_changes(
    changes: DataFrame, items: DataFrame, policy: Policy
) -> DataFrame:
    """Run `find_first_shortage` on any stock changes, such as a ledger subset or scenario."""
    return find_first_shortage(
        with_balances(aggregate_daily_flows(changes, policy), items)
    )


def project_daily_stock(balances: DataFrame, today: date, end_date: date) -> DataFrame:
    """Project each item's daily flows and balance from today to `end_date`, filling date gaps."""
    flow_entry = F.when(
        F.col("day") <= end_date, F.struct("day", F.struct("inflow", "outflow"))
    )
    date_spine = (
        balances.groupBy(ITEM_ID_COL)
        .agg(F.map_from_entries(F.collect_list(flow_entry)).alias("flows"))
        .select(
            ITEM_ID_COL, "flows", F.explode(date_range(today, end_date)).alias("day")
        )
    )
    flows = F.try_element_at("flows", "day")
    filled_flows = date_spine.select(
        ITEM_ID_COL,
        "day",
        F.zeroifnull(flows["inflow"]).alias("inflow"),
        F.zeroifnull(flows["outflow"]).alias("outflow"),
    )
    balance = F.sum(F.col("inflow") - F.col("outflow")).over(cumulative_window())
    return filled_flows.withColumn("balance", balance)


def compute_available_to_promise(balances: DataFrame) -> DataFrame:
    """Compute the quantity available to promise on each day without causing a later shortage."""
    # An expanding frame in descending order needs one pass; a shrinking frame needs one per row.
    reverse_window = (
        Window.partitionBy(ITEM_ID_COL)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    available = clamp_non_negative(F.min("balance").over(reverse_window))
    return balances.select(ITEM_ID_COL, "day", "balance", available.alias("available"))


def project_lost_sales(balances: DataFrame) -> DataFrame:
    """Project daily stock and lost units when unmet demand is lost rather than backordered.

    Cumulative lost units equal the largest shortage to date, so no recurrence is needed.
    """
    cumulative_lost = clamp_non_negative(-F.min("balance").over(cumulative_window()))
    prev_cumulative_lost = clamp_non_negative(
        -F.min("balance").over(preceding_days_window())
    )
    return balances.select(
        ITEM_ID_COL,
        "day",
        "net_quantity",
        (cumulative_lost - prev_cumulative_lost).alias("lost_units"),
        (F.col("balance") + cumulative_lost).alias("closing_stock"),
    )


def _parse_stock_levels(holdings: DataFrame) -> DataFrame:
    return holdings.select(
        ITEM_ID_COL,
        forms.integer("quantity_on_hand").alias("on_hand"),
        forms.integer("reorder_level").alias("reorder_level"),
        forms.integer("target_stock_level").alias("target"),
    )


def build_replenishment_plan(
    balances: DataFrame, holdings: DataFrame, items: DataFrame, today: date
) -> DataFrame:
    """Plan orders that restock an item to its target whenever it falls below its reorder level."""
    stock_levels = _parse_stock_levels(holdings).where(
        F.col("reorder_level").between(0, F.col("target"))
    )

    # An order can only be triggered when the balance, excluding planned orders, hits a new low.
    candidate_days = (
        balances.withColumn(
            "low_before", F.min("balance").over(preceding_days_window())
        )
        .join(stock_levels, ITEM_ID_COL)
        .where(F.col("balance") < F.least("low_before", "reorder_level"))
        .select(ITEM_ID_COL, "day", "balance", "reorder_level", "target")
    )

    def update_total_ordered(total_ordered: Column, row: Column) -> Column:
        needs_reorder = row["balance"] + total_ordered < row["reorder_level"]
        return F.when(needs_reorder, row["target"] - row["balance"]).otherwise(
            total_ordered
        )

    planned_orders = (
        with_recurrence(
            candidate_days, "ordered", F.lit(0).cast("bigint"), update_total_ordered
        )
        .withColumn(
            "planned_units",
            F.col("ordered") - F.lag("ordered", 1, 0).over(item_day_window()),
        )
        .where(F.col("planned_units") > 0)
    )
    return planned_orders.join(
        items.select(ITEM_ID_COL, lead_time_days()), ITEM_ID_COL
    ).select(
        ITEM_ID_COL,
        F.col("day").alias("need_date"),
        (F.col("target") - F.col("planned_units")).alias("balance_before"),
        "planned_units",
        (F.datediff("day", F.lit(today)) - F.col("lead_time_days")).alias("slack_days"),
    )


def propose_reorders(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Propose whole-pack orders for items whose stock position is at or below the reorder level."""
    open_changes = ledger.open_changes(data, replace(policy, in_units=False))
    open_totals = open_changes.groupBy(ITEM_ID_COL).agg(
        F.sum(F.when(ledger.is_type(ledger.PURCHASE), F.col("quantity"))).alias(
            "packs_due"
        ),
        F.sum(F.when(ledger.is_type(ledger.SALES), F.col("quantity"))).alias("sold"),
    )
    stock_position = (
        F.col("on_hand")
        + F.col("pack") * F.zeroifnull("packs_due")
        + F.zeroifnull("sold")
    )
    order_outers = ceil_div(F.col("target") - stock_position, F.col("pack"))
    return (
        data.stock_items.select(ITEM_ID_COL, "supplier_id", pack_size().alias("pack"))
        .join(_parse_stock_levels(data.stock_holdings), ITEM_ID_COL)
        .join(open_totals, ITEM_ID_COL, "left")
        .where(
            (stock_position <= F.col("reorder_level"))
            & (stock_position < F.col("target"))
        )
        .select(
            ITEM_ID_COL,
            "supplier_id",
            stock_position.alias("stock_position"),
            order_outers.alias("order_outers"),
            (order_outers * F.col("pack")).alias("order_units"),
        )
    )
