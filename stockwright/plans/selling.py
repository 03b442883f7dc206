"""Reports on demand, customers and sales orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.demand_forecast import forecast_demand
from stockwright.models.segments import demand_segments
from stockwright.operators import baskets, demand, movements, sales, sketches
from stockwright.policy import FIRST_DAY, TODAY
from stockwright.sources.catalog import Schema
from stockwright.sources.dataset import Dataset


def _load_stock_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.get_stock_issues(
        Dataset.from_parquet(spark, data_dir).stock_movements
    )


def days_of_cover(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each item's days of cover at its recent sales rate and flag dead stock."""
    dataset = Dataset.from_parquet(spark, data_dir)
    issues = movements.get_stock_issues(dataset.stock_movements)
    return demand.days_of_cover(
        issues, dataset.stock_holdings, dataset.stock_items, today
    )


def safety_stock(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each item's safety stock and reorder point for a 95% service level."""
    items = Dataset.from_parquet(spark, data_dir).stock_items
    return demand.safety_stock(_load_stock_issues(spark, data_dir), items, today)


def unusual_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock issues that are large outliers for their item, such as data entry errors."""
    return demand.unusual_issues(Dataset.from_parquet(spark, data_dir).stock_movements)


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed daily demand for items with intermittent sales."""
    return demand.smooth_demand(_load_stock_issues(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2016, 5, 2)
) -> DataFrame:
    """Return a four-week forecast and actuals per item, training on data before `first_week`."""
    return forecast_demand(_load_stock_issues(spark, data_dir), first_week)


def item_demand_segments(
    spark: SparkSession, data_dir: str, year: int = 2015
) -> DataFrame:
    """Cluster items into five planning segments with similar seasonality."""
    return demand_segments(_load_stock_issues(spark, data_dir), year)


def approx_item_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per item."""
    return sketches.estimate_customers_per_item(
        Dataset.from_parquet(spark, data_dir).stock_movements
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, schema: Schema | None = None
) -> DataFrame:
    """Estimate distinct customers over a trailing four-week window for each day.

    The underlying daily sketches are written to the `daily_customer_sketches` table.
    """
    schema = schema or Schema.for_one_run(spark, "customers")
    daily_sketches = sketches.build_daily_customer_sketches(
        Dataset.from_parquet(spark, data_dir).stock_movements
    )
    return sketches.estimate_active_customers(
        schema.replace_table("daily_customer_sketches", daily_sketches)
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue and classify them as A, B or C by cumulative share."""
    return sales.assign_abc_classes(
        Dataset.from_parquet(spark, data_dir).sales_order_lines
    )


def sales_backlog_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = TODAY,
) -> DataFrame:
    """Compute the historical daily backlog of unpicked sales lines, units and orders."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return sales.compute_backlog_history(
        dataset.sales_order_lines, dataset.sales_orders, first_day, last_day
    )


def order_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts and cycle times of picked and invoiced sales orders."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return sales.compute_cycle_times(
        dataset.sales_orders, dataset.sales_order_lines, dataset.sales_invoices
    )


def shipment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between picked and shipped quantities on sales orders."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return sales.find_shipment_mismatches(
        dataset.sales_order_lines,
        dataset.sales_orders,
        dataset.sales_invoices,
        dataset.stock_movements,
    )


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that co-occur in sales orders, where a shortage of one delays the other."""
    return baskets.items_ordered_together(
        Dataset.from_parquet(spark, data_dir).sales_order_lines
    )
