"""Open sales and purchase order lines that have not yet affected stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms


def get_open_purchase_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return unreceived purchase lines, including overdue ones. Quantities are in outer packs."""
    delivery_dates = orders.select(
        "purchase_order_id",
        forms.iso_date("expected_delivery_date").alias("expected_delivery_date"),
    )
    open_lines = lines.where(forms.is_open("last_receipt_date")).select(
        "purchase_order_id",
        "purchase_order_line_id",
        "stock_item_id",
        forms.integer("ordered_outers").alias("quantity"),
    )
    return open_lines.join(delivery_dates, "purchase_order_id")


def get_unpicked_lines(lines: DataFrame) -> DataFrame:
    """Return unpicked sales lines, with the quantity negated to represent a stock outflow."""
    return lines.where(forms.is_open("picking_completed_when")).select(
        "order_id",
        "order_line_id",
        "stock_item_id",
        (-forms.integer("quantity")).alias("quantity"),
    )


def get_orders_due_after(orders: DataFrame, today: date) -> DataFrame:
    """Return sales orders due after today, with the delivery date as `inventory_impact_date`."""
    due_date = forms.dmy_date("expected_delivery_date").alias("inventory_impact_date")
    return orders.select("order_id", due_date).where(
        F.col("inventory_impact_date") > today
    )


def sales_unfilled(lines: DataFrame, orders: DataFrame, today: date) -> DataFrame:
    """Return unpicked sales lines that are due after today."""
    return get_unpicked_lines(lines).join(
        get_orders_due_after(orders, today), "order_id"
    )
