"""Reports on stock movements and the stock levels and valuations derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.stockout_risk import stockout_risk
from stockwright.operators import cold_room, history, movements, sketches, valuation
from stockwright.policy import TODAY
from stockwright.sources import layout, records
from stockwright.sources.dataset import Dataset


def movement_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each movement with its item, transaction type, customer and supplier names."""
    return movements.enrich_movements(Dataset.from_parquet(spark, data_dir))


def movement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements by month, transaction type and chilled flag, with all subtotals."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return movements.rollup_movements(dataset.stock_movements, dataset.stock_items)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent items, customers and suppliers in the movements."""
    return sketches.find_heavy_hitters(
        Dataset.from_parquet(spark, data_dir).stock_movements
    )


def stock_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's daily stock balance from its movements."""
    return history.balance_history(
        Dataset.from_parquet(spark, data_dir).stock_movements
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find each item's historical stockout periods."""
    return history.stockout_spells(stock_balance_history(spark, data_dir), today)


def stockout_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2016, 5, 3)
) -> DataFrame:
    """Predict each item's probability of a stockout within four weeks, as of `cutoff`."""
    return stockout_risk(stock_balance_history(spark, data_dir), cutoff)


def inventory_turnover(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each item's inventory turnover over the last year to identify slow movers."""
    return history.turnover(
        Dataset.from_parquet(spark, data_dir).stock_movements, today
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each item's recorded stock on hand with the sum of its movements."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return history.reconcile(dataset.stock_movements, dataset.stock_holdings)


def stock_aging(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Break down each item's stock on hand by age, assuming FIFO consumption."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return history.stock_aging(dataset.stock_movements, dataset.stock_holdings, today)


def issue_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost each issue at the price of its item's latest receipt as of the issue date."""
    dataset = Dataset.from_parquet(spark, data_dir)
    issues = movements.get_stock_issues(dataset.stock_movements)
    return valuation.compute_issue_costs(
        issues, dataset.purchase_order_lines, dataset.stock_items
    )


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's moving average unit cost per receipt date."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return valuation.moving_average_cost(
        dataset.purchase_order_lines, dataset.stock_movements, dataset.stock_items
    )


def stock_group_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of stock on hand by stock group; an item may belong to several groups."""
    dataset = Dataset.from_parquet(spark, data_dir)
    memberships = records.get_valid_records(
        dataset.export_lines, layout.GROUP_MEMBERSHIPS
    )
    groups = records.build_current_snapshot(dataset.export_lines, layout.STOCK_GROUPS)
    return valuation.compute_stock_value_by_group(
        dataset.stock_holdings, memberships, groups
    )


def cold_room_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a cold room sensor exceeded the temperature limit for chilled stock."""
    export_lines = Dataset.from_parquet(spark, data_dir).export_lines
    readings = cold_room.readings(
        records.get_valid_records(export_lines, layout.COLD_ROOM_READINGS)
    )
    return cold_room.excursions(readings)
