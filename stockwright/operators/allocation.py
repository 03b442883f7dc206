"""Ship-complete allocation of on-hand stock to orders, earliest due date first.

The rule is sequential: whether an order can be filled depends on which earlier orders were
released. Most orders can still be resolved in parallel, because their outcome is the same either
way. Each iteration resolves those orders and deducts the released units from stock, which makes
more orders resolvable.

The result is identical to sequential allocation. The iteration count is the length of the longest
dependency chain, in which each order is unresolved until the previous one is decided. It does not
grow with order count alone, but the worst case takes one iteration per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import clamp_non_negative
from stockwright.operators.joins import join_summary, union_all
from stockwright.operators.scan import RunningSum, scan
from stockwright.session import checkpoint, checkpoint_and_count
from stockwright.sources.layout import ITEM_ID_COL

PRIORITY_ORDER = ("due_date", "order_id")


def ship_complete(unfilled_sales: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return each order's release status and, if it is blocked, the lowest blocking item ID."""
    demand = checkpoint(_aggregate_order_demand(unfilled_sales, holdings))
    allocated_units = F.when(F.col("released"), F.col("need"))
    running_allocations = scan(
        demand.join(_resolve_all_orders(demand), "order_id"),
        [ITEM_ID_COL],
        PRIORITY_ORDER,
        taken=RunningSum(allocated_units),
    )
    is_blocking = ~F.col("released") & (F.col("need") > F.col("stock") - F.col("taken"))
    return running_allocations.groupBy("order_id", "due_date").agg(
        F.sum("need").alias("units"),
        F.bool_and("released").alias("released"),
        F.min(F.when(is_blocking, F.col(ITEM_ID_COL))).alias("blocking_item_id"),
    )


def _aggregate_order_demand(
    unfilled_sales: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Return the required units (`need`) and on-hand `stock` for each order and item."""
    stock = holdings.select(
        ITEM_ID_COL, forms.integer("quantity_on_hand").alias("stock")
    )
    return (
        unfilled_sales.where(F.isnotnull(ITEM_ID_COL) & (F.col("quantity") < 0))
        .dropDuplicates(["order_line_id"])
        .groupBy(
            "order_id", F.col("inventory_impact_date").alias("due_date"), ITEM_ID_COL
        )
        .agg(F.sum(-F.col("quantity")).alias("need"))
        .join(stock, ITEM_ID_COL, "left")
        .withColumn("stock", clamp_non_negative("stock"))
    )


def _resolve_all_orders(demand: DataFrame) -> DataFrame:
    """Return `released` per `order_id`. Each iteration resolves at least the earliest order."""
    decisions, pending_count = [], None
    while pending_count != 0:
        decisions.append(checkpoint(_resolve_unambiguous_orders(demand)))
        demand, pending_count = checkpoint_and_count(
            _get_pending_demand(demand, decisions[-1])
        )
    return union_all(decisions)


def _resolve_unambiguous_orders(demand: DataFrame) -> DataFrame:
    """Reject orders that exceed stock; release those fillable even if all earlier orders ship."""
    is_fillable = F.col("need") <= F.col("stock")
    cumulative_demand = scan(
        demand,
        [ITEM_ID_COL],
        PRIORITY_ORDER,
        claimed=RunningSum(F.when(is_fillable, F.col("need"))),
    )
    return (
        cumulative_demand.groupBy("order_id")
        .agg(
            F.bool_and(is_fillable).alias("possible"),
            F.bool_and(is_fillable & (F.col("claimed") <= F.col("stock"))).alias(
                "released"
            ),
        )
        .where(F.col("released") | ~F.col("possible"))
        .drop("possible")
    )


def _get_pending_demand(demand: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the demand of unresolved orders, with released units deducted from stock.

    Deducting a later order's units first is safe: it was released only because there is enough
    stock of its items for all earlier orders as well.
    """
    demand_with_status = demand.join(decisions, "order_id", "left")
    allocations = (
        demand_with_status.where("released")
        .groupBy(ITEM_ID_COL)
        .agg(F.sum("need").alias("taken"))
    )
    return (
        join_summary(
            demand_with_status.where(F.isnull("released")),
            allocations,
            ITEM_ID_COL,
            "left",
        )
        .withColumn("stock", F.col("stock") - F.zeroifnull("taken"))
        .select(*demand.columns)
    )
