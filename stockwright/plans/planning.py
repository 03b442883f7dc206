"""Supply planning reports: projected shortages, customer impact and mitigation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import (
    advice,
    allocation,
    lateness,
    open_orders,
    pegging,
    projection,
    shortages,
)
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset


def _load_daily_balances(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    return projection.compute_daily_balances(
        Dataset.from_parquet(spark, data_dir), policy
    )


def _end_of_next_month(today: date) -> date:
    return (today.replace(day=1) + timedelta(days=62)).replace(day=1) - timedelta(
        days=1
    )


def first_shortage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the start date, shortfall and recovery date for each item projected to run short."""
    return projection.find_first_shortage(_load_daily_balances(spark, data_dir, policy))


def first_shortage_in_units(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the shortages that remain when purchases are counted in units, not outer packs."""
    return first_shortage(spark, data_dir, replace(policy, in_units=True))


def late_delivery_shortages(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find items with new, earlier or larger shortages if historical supplier delays continue."""
    return lateness.shortages_if_late(Dataset.from_parquet(spark, data_dir), policy)


def projected_stock_daily(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Project each item's daily stock from today to the end of next month."""
    balances = _load_daily_balances(spark, data_dir, policy)
    return projection.project_daily_stock(
        balances, policy.today, _end_of_next_month(policy.today)
    )


def available_to_promise(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute how much can be promised per item and date without leaving a later order short."""
    return projection.compute_available_to_promise(
        _load_daily_balances(spark, data_dir, policy)
    )


def lost_sales_projection(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Project daily stock and lost sales in units, assuming no backorders."""
    return projection.project_lost_sales(_load_daily_balances(spark, data_dir, policy))


def replenishment_plan(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan the orders that keep each item at its reorder level, with the time left for each."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return projection.build_replenishment_plan(
        projection.compute_daily_balances(dataset, policy),
        dataset.stock_holdings,
        dataset.stock_items,
        policy.today,
    )


def reorder_proposals(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Propose immediate orders, in whole packs, for items at or below their reorder level."""
    return projection.propose_reorders(Dataset.from_parquet(spark, data_dir), policy)


def supply_demand_pegging(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Peg each open sales line to stock on hand or purchase lines in FIFO order."""
    pegged_demand = pegging.peg_demand(Dataset.from_parquet(spark, data_dir), policy)
    return pegged_demand.drop("purchase_order_id")


def order_fill_status(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whether and when each open sales order can be shipped in full."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return pegging.compute_order_fill_status(
        pegging.peg_demand(dataset, policy), dataset.sales_orders
    )


def customer_shortage_exposure(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the customers affected by projected shortages and the sales value at risk."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return pegging.compute_customer_exposure(
        pegging.peg_demand(dataset, policy),
        dataset.sales_order_lines,
        dataset.sales_orders,
        dataset.sales_customers,
    )


def rush_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find purchase lines that arrive too late for a shortage but could be expedited in time."""
    return shortages.find_rush_candidates(Dataset.from_parquet(spark, data_dir), policy)


def substitute_items(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find up to three in-stock variants, closest in price, for each item that will run short."""
    dataset = Dataset.from_parquet(spark, data_dir)
    shortage_items = projection.find_first_shortage(
        projection.compute_daily_balances(dataset, policy)
    )
    return shortages.find_substitutes(
        shortage_items, dataset.stock_items, dataset.stock_holdings
    )


def shortage_clusters(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster items whose shortages block the same sales orders and are best resolved together."""
    return shortages.shortage_clusters(Dataset.from_parquet(spark, data_dir), policy)


def ship_complete_allocation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate stock on hand to open orders that can ship in full, earliest due date first."""
    dataset = Dataset.from_parquet(spark, data_dir)
    open_sales_lines = open_orders.sales_unfilled(
        dataset.sales_order_lines, dataset.sales_orders, policy.today
    )
    return allocation.ship_complete(open_sales_lines, dataset.stock_holdings)


def shortage_advice(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recommend an action (rush, substitute, postpone or escalate) and a contact for late units."""
    return advice.shortage_advice(Dataset.from_parquet(spark, data_dir), policy)
