"""Reports on purchase orders, lead times and supplier performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.receipt_delay import forecast_delays
from stockwright.operators import purchasing, sketches
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset


def po_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all purchase orders, sorted numerically by supplier ID."""
    return purchasing.list_orders(Dataset.from_parquet(spark, data_dir).purchase_orders)


def distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct suppliers with purchase orders, sorted numerically by ID."""
    return purchasing.list_suppliers_with_orders(
        Dataset.from_parquet(spark, data_dir).purchase_orders
    )


def supplier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suppliers that have purchase orders."""
    return purchasing.supplier_count(
        Dataset.from_parquet(spark, data_dir).purchase_orders
    )


def top_suppliers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the suppliers with the most purchase orders."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return purchasing.top_suppliers(
        dataset.purchase_orders, dataset.purchasing_suppliers, count
    )


def po_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase order with the days between its order and expected delivery dates."""
    return purchasing.with_lead_days(
        Dataset.from_parquet(spark, data_dir).purchase_orders
    )


def supplier_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's average promised lead time across its purchase orders."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return purchasing.compute_supplier_lead_time(
        dataset.purchasing_suppliers, dataset.purchase_orders
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's median and tail promised lead times, which the average hides."""
    return sketches.estimate_lead_time_quantiles(
        Dataset.from_parquet(spark, data_dir).purchase_orders
    )


def overdue_purchase_aging(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build an aging report of each supplier's overdue open purchase lines."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return purchasing.compute_overdue_aging(
        dataset.purchase_order_lines, dataset.purchase_orders, policy
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's on-time performance, fill rate and spend per quarter."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return purchasing.build_supplier_scorecard(
        dataset.purchase_order_lines, dataset.purchase_orders
    )


def lead_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's actual lead times with the catalogue lead time used for rush advice."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return purchasing.compute_lead_time_drift(
        dataset.purchase_order_lines, dataset.purchase_orders, dataset.stock_items
    )


def receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between quantities recorded as received and inbound stock movements."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return purchasing.find_receipt_mismatches(
        dataset.purchase_order_lines, dataset.stock_movements, dataset.stock_items
    )


def receipt_delay_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2016, 3, 1)
) -> DataFrame:
    """Predict the receipt delay of each line ordered since `cutoff`, training on earlier lines."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return forecast_delays(
        dataset.purchase_order_lines,
        dataset.purchase_orders,
        dataset.stock_items,
        cutoff,
    )
