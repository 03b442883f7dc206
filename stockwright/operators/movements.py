"""Cleaning, enrichment and aggregation of stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.dates import format_month
from stockwright.functions.quantities import sum_units_in, units_out
from stockwright.operators.joins import join_lookup
from stockwright.partitioning import deduplicate_by_key
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL

MOVEMENT_ID_COL = "stock_item_transaction_id"
OCCURRED_WHEN_COL = "transaction_occurred_when"

ENRICHED_COLUMNS = (
    MOVEMENT_ID_COL,
    ITEM_ID_COL,
    "stock_item_name",
    "transaction_type_id",
    "transaction_type_name",
    "customer_id",
    "customer_name",
    "invoice_id",
    "supplier_id",
    "supplier_name",
    "purchase_order_id",
    OCCURRED_WHEN_COL,
    "quantity",
)


def clean_movements(movements: DataFrame) -> DataFrame:
    """Parse `occurred_at`, `day` and `quantity`, deduplicate by ID and drop unparseable rows."""
    parsed = movements.select(
        MOVEMENT_ID_COL,
        ITEM_ID_COL,
        "transaction_type_id",
        "customer_id",
        forms.timestamp(OCCURRED_WHEN_COL).alias("occurred_at"),
        forms.timestamp_date(OCCURRED_WHEN_COL).alias("day"),
        forms.integer("quantity").alias("quantity"),
    )
    # Few rows fail to parse, and filtering last avoids parsing each string twice.
    return deduplicate_by_key(parsed, MOVEMENT_ID_COL).where(
        F.isnotnull("day") & F.isnotnull("quantity")
    )


def get_item_movements(movements: DataFrame) -> DataFrame:
    """Return cleaned movements with a non-null item ID."""
    return clean_movements(movements.where(F.isnotnull(ITEM_ID_COL)))


def get_stock_issues(movements: DataFrame) -> DataFrame:
    """Return cleaned movements that issue an item to a customer, with positive `units`."""
    customer_movements = get_item_movements(movements.where(F.isnotnull("customer_id")))
    return customer_movements.where(F.col("quantity") < 0).select(
        MOVEMENT_ID_COL,
        ITEM_ID_COL,
        "occurred_at",
        "day",
        (-F.col("quantity")).alias("units"),
    )


def with_dimension_names(movements: DataFrame, data: Dataset) -> DataFrame:
    """Add item, transaction type, customer and supplier names, or null where there is no match.

    Most movements have a null supplier or customer. Item names are long, so they are joined late
    and pass through only one more join, with the small transaction type table.
    """
    for dimension in (
        data.purchasing_suppliers.select("supplier_id", "supplier_name"),
        data.sales_customers.select("customer_id", "customer_name"),
        data.stock_items.select(ITEM_ID_COL, "stock_item_name"),
        data.transaction_types.select("transaction_type_id", "transaction_type_name"),
    ):
        movements = join_lookup(
            movements, dimension, dimension.columns[0], MOVEMENT_ID_COL
        )
    return movements.select(*ENRICHED_COLUMNS)


def enrich_movements(data: Dataset) -> DataFrame:
    """Left-join movements to invoices and add dimension names. Duplicate invoice IDs fan out rows.

    The join to purchase orders is skipped: their IDs are unique, so it would not change the result.
    """
    invoice_ids = data.sales_invoices.select("invoice_id")
    return with_dimension_names(
        join_lookup(data.stock_movements, invoice_ids, "invoice_id", MOVEMENT_ID_COL),
        data,
    )


def rollup_movements(movements: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate movements by month, transaction type and chilled flag, with all subtotals.

    The cube's eight grouping sets are computed from pre-aggregated totals, not from raw movements.
    """
    chilled_items = items.where(forms.integer("is_chiller_stock") == 1).select(
        ITEM_ID_COL, F.lit(True).alias("chilled")
    )
    base_totals = (
        clean_movements(movements)
        .join(chilled_items, ITEM_ID_COL, "left")
        .groupBy(
            format_month(F.col("day")).alias("month"),
            "transaction_type_id",
            F.isnotnull("chilled").alias("chilled"),
        )
        .agg(F.count("*").alias("movement_count"), sum_units_in(), units_out())
    )
    dimension_cols = base_totals.columns[:3]
    measure_cols = base_totals.columns[3:]
    return (
        base_totals.cube(*dimension_cols)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(F.sum(c).alias(c) for c in measure_cols),
        )
        .select("level", *base_totals.columns)
    )
