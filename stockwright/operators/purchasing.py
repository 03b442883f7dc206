"""Purchase orders, lead times and supplier performance."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.dates import day_interval
from stockwright.functions.quantities import (
    lead_time_days,
    pack_size,
    total,
    total_value,
)
from stockwright.operators.joins import union_all
from stockwright.operators.quantiles import MEDIAN, compute_exact_quantiles
from stockwright.operators.scan import sort_and_number
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.layout import (
    ITEM_ID_COL,
    PURCHASE_LINES,
    PURCHASE_ORDERS,
    STOCK_MOVEMENTS,
)

SUPPLIER_ID_COL = "supplier_id"
PURCHASE_ORDER_ID_COL = "purchase_order_id"


def list_orders(orders: DataFrame) -> DataFrame:
    """Return all orders with row numbers, sorted numerically by supplier ID and order ID."""
    return sort_and_number(orders, SUPPLIER_ID_COL, PURCHASE_ORDER_ID_COL)


def list_suppliers_with_orders(orders: DataFrame) -> DataFrame:
    """Return the distinct supplier IDs with row numbers, sorted numerically with nulls first."""
    return sort_and_number(orders.select(SUPPLIER_ID_COL).distinct(), SUPPLIER_ID_COL)


def supplier_count(orders: DataFrame) -> DataFrame:
    """Return one row with counts of distinct suppliers, orders and orders without a supplier."""
    return orders.agg(
        F.count_distinct(SUPPLIER_ID_COL).alias("supplier_count"),
        F.count("*").alias("order_count"),
        F.count_if(F.isnull(SUPPLIER_ID_COL)).alias("orders_without_supplier"),
    )


def top_suppliers(
    orders: DataFrame, suppliers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` suppliers by order count, breaking ties by lowest supplier ID."""
    top_suppliers = (
        orders.where(F.isnotnull(SUPPLIER_ID_COL))
        .groupBy(SUPPLIER_ID_COL)
        .agg(F.count("*").alias("order_count"))
        .join(suppliers, SUPPLIER_ID_COL, "left")
        .orderBy(F.desc("order_count"), SUPPLIER_ID_COL)
        .limit(top_n)
    )
    sort_struct = F.struct(
        -F.col("order_count"), SUPPLIER_ID_COL, "supplier_name", "order_count"
    )
    return top_suppliers.select(
        F.posexplode(F.sort_array(F.collect_list(sort_struct)))
    ).select(
        (F.col("pos") + 1).alias("position"),
        "col.supplier_id",
        "col.supplier_name",
        "col.order_count",
    )


def with_lead_days(orders: DataFrame) -> DataFrame:
    """Prepend `expected_lead_days`, the days from order date to expected delivery date."""
    lead_days = day_interval(
        forms.iso_date("expected_delivery_date"), forms.iso_date("order_date")
    )
    return orders.select(lead_days.alias("expected_lead_days"), "*")


def compute_supplier_lead_time(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all suppliers with their average expected lead time, rounded to whole days."""
    avg_lead_days = F.round(F.avg("expected_lead_days")).alias("average_lead_days")
    return suppliers.join(
        with_lead_days(orders).groupBy(SUPPLIER_ID_COL).agg(avg_lead_days),
        SUPPLIER_ID_COL,
        "left",
    )


def join_lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join parsed, deduplicated purchase lines to their parsed orders."""
    return PURCHASE_LINES.read_once(lines).join(
        PURCHASE_ORDERS.read(orders), PURCHASE_ORDER_ID_COL
    )


def compute_overdue_aging(
    lines: DataFrame, orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate overdue open lines by supplier and aging bucket as of `policy.today`."""
    days_overdue = F.datediff(F.lit(policy.today), "expected_delivery_date")
    aging_bucket = (
        F.when(days_overdue <= 7, "1-7")
        .when(days_overdue <= 30, "8-30")
        .when(days_overdue <= 90, "31-90")
        .otherwise("91+")
    )
    outers = F.col("ordered_outers")
    price = F.col("expected_unit_price_per_outer")
    order_totals = (
        PURCHASE_LINES.read_once(lines.where(forms.is_open("last_receipt_date")))
        .groupBy(PURCHASE_ORDER_ID_COL)
        .agg(
            F.count("*").alias("lines"),
            total(outers).alias("outers"),
            total_value(outers, price).alias("value"),
        )
    )
    return (
        order_totals.join(PURCHASE_ORDERS.read(orders), PURCHASE_ORDER_ID_COL)
        .where(
            (days_overdue > 0)
            & ~F.col(PURCHASE_ORDER_ID_COL).isin(*policy.excluded_orders)
        )
        .groupBy(SUPPLIER_ID_COL, aging_bucket.alias("bucket"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("outers").alias("outers"),
            F.sum("value").alias("open_value"),
            F.max(days_overdue).alias("max_days_overdue"),
        )
    )


def build_supplier_scorecard(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute on-time rate, in-full rate, delay and spend per supplier and receipt quarter."""
    days_late = F.datediff("last_receipt_date", "expected_delivery_date")
    received_outers = F.col("received_outers")
    return (
        join_lines_with_orders(lines, orders)
        .where(days_late.isNotNull() & F.isnotnull(SUPPLIER_ID_COL))
        .groupBy(
            SUPPLIER_ID_COL,
            F.trunc("last_receipt_date", "quarter").alias("quarter_start"),
        )
        .agg(
            F.count("*").alias("line_count"),
            (F.count_if(days_late <= 0) / F.count("*")).alias("on_time_rate"),
            (
                F.count_if(received_outers >= F.col("ordered_outers")) / F.count("*")
            ).alias("in_full_rate"),
            F.avg(F.when(days_late > 0, days_late)).alias("mean_days_late"),
            total_value(received_outers, F.col("expected_unit_price_per_outer")).alias(
                "spend"
            ),
        )
    )


def compute_lead_time_drift(
    lines: DataFrame, orders: DataFrame, items: DataFrame, min_receipts: int = 3
) -> DataFrame:
    """Compare each item's catalogue lead time with quantiles of its actual lead times."""
    lead_days = F.datediff("last_receipt_date", "order_date")
    grouped_receipts = (
        join_lines_with_orders(lines, orders)
        .where(lead_days >= 0)
        .groupBy(ITEM_ID_COL, lead_days.alias("lead"))
    )
    actual_lead_times = compute_exact_quantiles(
        grouped_receipts.count(),
        [ITEM_ID_COL],
        "lead",
        fastest_days=Fraction(0),
        median_days=MEDIAN,
        p90_days=Fraction(9, 10),
    )
    catalogue_lead_times = items.select(ITEM_ID_COL, lead_time_days())
    return (
        actual_lead_times.where(F.col("count") >= min_receipts)
        .withColumnRenamed("count", "receipt_count")
        .join(catalogue_lead_times, ITEM_ID_COL)
        .withColumn("drift_days", F.col("median_days") - F.col("lead_time_days"))
    )


def find_receipt_mismatches(
    lines: DataFrame, movements: DataFrame, items: DataFrame
) -> DataFrame:
    """Return order-item pairs whose received units do not reconcile with stock movements."""
    has_keys = F.isnotnull(PURCHASE_ORDER_ID_COL) & F.isnotnull(ITEM_ID_COL)
    booked_receipts = PURCHASE_LINES.read_once(lines.where(has_keys)).select(
        PURCHASE_ORDER_ID_COL,
        ITEM_ID_COL,
        "received_outers",
        F.lit(True).alias("is_line"),
    )
    receipt_movements = STOCK_MOVEMENTS.read_once(movements.where(has_keys)).select(
        PURCHASE_ORDER_ID_COL, ITEM_ID_COL, "quantity", F.lit(False).alias("is_line")
    )
    status = (
        F.when(~F.bool_or("is_line"), "no_line")
        .when(F.bool_and("is_line"), "no_movement")
        .otherwise("differs")
    )
    receipt_totals = (
        union_all([booked_receipts, receipt_movements])
        .groupBy(PURCHASE_ORDER_ID_COL, ITEM_ID_COL)
        .agg(
            total("received_outers").alias("outers"),
            total("quantity").alias("moved_units"),
            status.alias("status"),
        )
    )
    booked_units = F.col("outers") * F.coalesce("pack", F.lit(1))
    return (
        receipt_totals.join(
            items.select(ITEM_ID_COL, pack_size().alias("pack")), ITEM_ID_COL, "left"
        )
        .select(
            PURCHASE_ORDER_ID_COL,
            ITEM_ID_COL,
            booked_units.alias("booked_units"),
            "moved_units",
            "status",
        )
        .where(F.col("booked_units") != F.col("moved_units"))
    )
