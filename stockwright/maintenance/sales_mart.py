"""A persisted star schema with a sales fact table and customer and item dimensions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.dates import format_month
from stockwright.functions.quantities import MONEY_TYPE
from stockwright.operators.joins import union_all
from stockwright.session import checkpoint, run_concurrently, create_small_dataframe
from stockwright.sources import layout, records
from stockwright.sources.catalog import Schema
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL
from stockwright.sources.typed_load import cast_columns

CUSTOMERS = "dim_customer"
ITEMS = "dim_item"
FACTS = "fact_sales"
REFUSED = "refused_sales"
# Key of the unknown dimension member, used for facts with no matching customer or item.
UNKNOWN_KEY = -(2**63)

CUSTOMER_KEY = "customer_id"


def build_mart(dataset: Dataset, schema: Schema) -> None:
    """Write both dimensions, the fact table (one row per sales line) and the rejected lines.

    Overwrites existing data. Raises RuntimeError if row counts do not reconcile with the source.
    """
    dimensions = {
        CUSTOMERS: _add_unknown_member(_build_customer_dimension(dataset)),
        ITEMS: _add_unknown_member(
            cast_columns(dataset.stock_items, layout.STOCK_ITEMS)
        ),
    }
    customers, items = run_concurrently(
        schema.spark,
        lambda name: schema.replace_table(name, dimensions[name]),
        dimensions,
    )
    lines = checkpoint(_validate_lines(dataset))
    rejected_lines = schema.replace_table(REFUSED, lines.where(F.isnotnull("reason")))
    facts = schema.replace_table(
        FACTS, _build_facts(lines.where(F.isnull("reason")), customers, items)
    )

    written_count = facts.count() + rejected_lines.count()
    if written_count != (
        source_count := dataset.sales_order_lines.select("order_line_id")
        .distinct()
        .count()
    ):
        raise RuntimeError(
            f"the mart accounts for {written_count} sales lines, but there are {source_count}"
        )


def monthly_revenue(schema: Schema) -> DataFrame:
    """Return line and order counts, revenue and tax by month, customer category and buying group."""
    return (
        schema.table(FACTS)
        .join(schema.table(CUSTOMERS), CUSTOMER_KEY)
        .groupBy(
            format_month(F.col("order_date")).alias("month"),
            "customer_category",
            "buying_group",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
            F.sum("tax").alias("tax"),
        )
    )


def _build_customer_dimension(dataset: Dataset) -> DataFrame:
    customers = cast_columns(dataset.sales_customers, layout.CUSTOMERS)
    for table in (layout.CUSTOMER_CATEGORIES, layout.BUYING_GROUPS):
        lookup = cast_columns(
            records.build_current_snapshot(dataset.export_lines, table), table
        )
        customers = customers.join(lookup, table.key, "left")
    return customers.selectExpr(
        CUSTOMER_KEY,
        "customer_name",
        "customer_category_name AS customer_category",
        "buying_group_name AS buying_group",
    )


def _add_unknown_member(dimension: DataFrame) -> DataFrame:
    unknown_member = create_small_dataframe(
        dimension.sparkSession, [(UNKNOWN_KEY,)], f"{dimension.columns[0]} bigint"
    )
    return union_all([dimension, unknown_member])


def _validate_lines(dataset: Dataset) -> DataFrame:
    """Deduplicate sales lines and add order date, customer and rejection `reason` (null if valid)."""
    orders = layout.SALES_ORDERS.read(dataset.sales_orders).select(
        "order_id", CUSTOMER_KEY, "order_date", F.lit(True).alias("has_order")
    )
    reason = F.when(F.isnull("has_order"), "unknown_order")
    for column in ("quantity", "unit_price", "order_date"):
        reason = reason.when(F.isnull(column), f"no_{column}")
    lines = layout.SALES_LINES.read_once(dataset.sales_order_lines).join(
        orders, "order_id", "left"
    )
    return lines.withColumn("reason", reason).drop("has_order")


def _build_facts(lines: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    # These precisions fit every parseable value and keep products within the 38-digit decimal limit.
    revenue = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast(
        "decimal(11,2)"
    )
    tax = (
        revenue
        * F.zeroifnull("tax_rate").cast("decimal(12,3)")
        * F.lit(Decimal("0.01"))
    )
    return (
        lines.join(
            customers.selectExpr(CUSTOMER_KEY, f"{CUSTOMER_KEY} AS customer"),
            CUSTOMER_KEY,
            "left",
        )
        .join(
            items.selectExpr(ITEM_ID_COL, f"{ITEM_ID_COL} AS item", "tax_rate"),
            ITEM_ID_COL,
            "left",
        )
        .select(
            "order_line_id",
            "order_id",
            F.coalesce("customer", F.lit(UNKNOWN_KEY)).alias(CUSTOMER_KEY),
            F.coalesce("item", F.lit(UNKNOWN_KEY)).alias(ITEM_ID_COL),
            "order_date",
            "quantity",
            "unit_price",
            revenue.alias("revenue"),
            tax.cast("decimal(38,7)").alias("tax"),
        )
    )
