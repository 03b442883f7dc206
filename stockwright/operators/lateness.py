"""What-if analysis of stock shortages based on historical supplier delays."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import clamp_non_negative
from stockwright.operators import ledger, projection
from stockwright.operators.joins import join_summary, union_all
from stockwright.operators.purchasing import (
    PURCHASE_ORDER_ID_COL,
    SUPPLIER_ID_COL,
    join_lines_with_orders,
)
from stockwright.operators.quantiles import compute_exact_quantiles
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.session import checkpoint
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL

IMPACT_DATE = "inventory_impact_date"


def supplier_delays(
    lines: DataFrame, orders: DataFrame, quantile: Fraction
) -> DataFrame:
    """Compute each supplier's `delay` in days at `quantile`, counting early deliveries as 0."""
    delay_days = F.datediff("last_receipt_date", "expected_delivery_date")
    received_lines = join_lines_with_orders(lines, orders).where(
        delay_days.isNotNull() & F.isnotnull(SUPPLIER_ID_COL)
    )
    histogram = received_lines.groupBy(
        SUPPLIER_ID_COL, clamp_non_negative(delay_days).alias("days")
    ).count()
    return compute_exact_quantiles(
        histogram, [SUPPLIER_ID_COL], "days", delay=quantile
    ).drop("count")


def shortages_if_late(
    data: Dataset, policy: Policy = DEFAULT_POLICY, quantile: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Find items with a new, earlier or larger shortage when every purchase is delayed.

    The ledger assumes that deliveries arrive on their expected dates. Here each open purchase is
    shifted by its supplier's delay. Overdue or undated purchases are shifted from today, and those
    from suppliers with no delivery history are not shifted. The `planned_` columns are null for
    items with no shortage in the on-time scenario. Purchases are always converted to units to
    match stock and sales.
    """
    policy = replace(policy, in_units=True)
    delays = supplier_delays(data.purchase_order_lines, data.purchase_orders, quantile)
    order_delays = join_summary(data.purchase_orders, delays, SUPPLIER_ID_COL).select(
        F.col(PURCHASE_ORDER_ID_COL).alias("order_id"), "delay"
    )
    changes = ledger.stock_changes(data, policy)
    is_purchase = ledger.is_type(ledger.PURCHASE)
    purchases = changes.where(is_purchase).join(order_delays, "order_id", "left")
    planned_changes = checkpoint(
        union_all([purchases, changes.where(~is_purchase)])
        .groupBy(
            ITEM_ID_COL,
            "order_type",
            F.greatest(IMPACT_DATE, F.lit(policy.today)).alias(IMPACT_DATE),
            "delay",
        )
        .agg(F.sum("quantity").alias("quantity"))
    )
    delayed_changes = planned_changes.withColumn(
        IMPACT_DATE, F.date_add(IMPACT_DATE, F.zeroifnull("delay"))
    )

    def find_shortages(scenario_changes: DataFrame) -> DataFrame:
        shortages = projection.find_shortages_from_changes(
            scenario_changes, data.stock_items, policy
        )
        return shortages.select(ITEM_ID_COL, "first_short_date", "lowest_balance")

    planned_shortages = find_shortages(planned_changes).toDF(
        ITEM_ID_COL, "planned_short_date", "planned_lowest_balance"
    )
    is_worse = (
        F.isnull("planned_short_date")
        | (F.col("first_short_date") < F.col("planned_short_date"))
        | (F.col("lowest_balance") < F.col("planned_lowest_balance"))
    )
    return (
        find_shortages(delayed_changes)
        .join(planned_shortages, ITEM_ID_COL, "left")
        .where(is_worse)
    )
