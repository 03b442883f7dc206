"""The stock ledger: each item's stock on hand, open sales and open purchases in date order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import lead_time_days, pack_size
from stockwright.operators import open_orders
from stockwright.operators.joins import union_all
from stockwright.operators.scan import (
    Measure,
    Lag,
    RunningSum,
    Total,
    row_position,
    scan,
    scan_where_any,
)
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL, LEDGER_TABLES

ON_HAND = "ON-HAND"
PURCHASE = "PURCHASE"
SALES = "SALES"

BALANCE = "expected_quantity_on_hand"
CHANGE_COLUMNS = (
    "order_type",
    "order_id",
    "order_line_id",
    ITEM_ID_COL,
    "quantity",
    "inventory_impact_date",
)
ITEM_COLUMNS = ("stock_item_name", "stock_supplier_id", "stock_lead_time_days")
LEDGER_SCHEMA = (
    "order_type string, order_id bigint, order_line_id bigint, stock_item_id bigint, "
    "quantity bigint, inventory_impact_date date, expected_quantity_on_hand bigint, "
    "stock_item_name string, stock_supplier_id bigint, stock_lead_time_days int"
)

# Filtering these tables by item restricts the ledger to those items.
ITEM_TABLES = tuple(table for table in LEDGER_TABLES if ITEM_ID_COL in table.columns)

# Sort by every column so that only identical rows tie and the balances are deterministic.
LEDGER_ORDER = (
    "inventory_impact_date",
    "order_type",
    "order_id",
    "order_line_id",
    "quantity",
)


def is_type(order_type: str) -> Column:
    """Return a predicate matching ledger rows of the given order type."""
    return F.col("order_type") == order_type


def open_purchases(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return purchase lines not yet received, omitting orders excluded by the policy."""
    open_lines = open_orders.get_open_purchase_lines(
        data.purchase_order_lines, data.purchase_orders
    )
    included_lines = open_lines.where(
        ~F.col("purchase_order_id").isin(*policy.excluded_orders)
    )
    if not policy.in_units:
        return included_lines
    pack_sizes = data.stock_items.select(ITEM_ID_COL, pack_size().alias("pack"))
    units = F.col("quantity") * F.coalesce("pack", F.lit(1))
    return (
        included_lines.join(pack_sizes, ITEM_ID_COL, "left")
        .withColumn("quantity", units)
        .drop("pack")
    )


def open_changes(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per open sales or purchase line, keeping duplicates. Lines may be streams."""
    sales = open_orders.sales_unfilled(
        data.sales_order_lines, data.sales_orders, policy.today
    )
    purchases = open_purchases(data, policy).withColumnsRenamed(
        {
            "purchase_order_id": "order_id",
            "purchase_order_line_id": "order_line_id",
            "expected_delivery_date": "inventory_impact_date",
        }
    )
    tagged_dfs = [
        sales.withColumn("order_type", F.lit(SALES)),
        purchases.withColumn("order_type", F.lit(PURCHASE)),
    ]
    return union_all(tagged_dfs).where(F.isnotnull(ITEM_ID_COL)).select(*CHANGE_COLUMNS)


def on_hand_changes(holdings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Convert each holding to a stock change dated today."""
    return holdings.select(
        F.lit(ON_HAND).alias("order_type"),
        ITEM_ID_COL,
        forms.integer("quantity_on_hand").alias("quantity"),
        F.lit(policy.today).alias("inventory_impact_date"),
    )


def stock_changes(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Union all open lines and holdings, whether or not their item qualifies for the ledger."""
    return union_all(
        [open_changes(data, policy), on_hand_changes(data.stock_holdings, policy)]
    )


def needs_attention(policy: Policy) -> Column:
    """Return a predicate for changes that put an item in the ledger: open lines or low stock."""
    return ~is_type(ON_HAND) | (F.col("quantity") < policy.low_stock)


def ledger_item_ids(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the item IDs that qualify for the ledger, without checking the item catalogue."""
    return (
        stock_changes(data, policy)
        .where(needs_attention(policy))
        .select(ITEM_ID_COL)
        .distinct()
    )


def filter_by_items(data: Dataset, item_ids: DataFrame) -> Dataset:
    """Filter the dataset to the given items before lines are joined to their orders."""
    filtered_tables = {
        t.name: data.table(t.name).join(item_ids, ITEM_ID_COL, "semi")
        for t in ITEM_TABLES
    }
    return data.replacing(**filtered_tables)


def two_row_entries(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return numbered stock changes whose expected quantity sums the current and previous rows.

    This is the value shown in the published views. It is not a running total: any two consecutive
    sales give a negative number. Use `running_entries` for the true balance.
    """
    entries = _scan_and_filter_items(
        stock_changes(data, policy), policy, before=Lag("quantity")
    )
    return entries.withColumn(BALANCE, _two_row_sum())


def running_entries(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return numbered stock changes whose expected quantity is the item's running total."""
    return _scan_and_filter_items(
        stock_changes(data, policy), policy, **{BALANCE: RunningSum("quantity")}
    )


def build_ledger(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Inner-join entries to `items`, adding each item's name, supplier and lead time."""
    item_attributes = items.select(
        ITEM_ID_COL,
        "stock_item_name",
        F.col("supplier_id").alias("stock_supplier_id"),
        lead_time_days().alias("stock_lead_time_days"),
    )
    return entries.join(item_attributes, ITEM_ID_COL).select(
        "position", *CHANGE_COLUMNS, BALANCE, *ITEM_COLUMNS
    )


def two_row_ledger(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the ledger with the two-row expected quantity."""
    return build_ledger(two_row_entries(data, policy), data.stock_items)


def running_ledger(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the ledger with the true running balance."""
    return build_ledger(running_entries(data, policy), data.stock_items)


def item_inventory(
    data: Dataset, item_id: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one item's two-row ledger in ledger order, pushing the ID filter down to the scans."""
    filtered_tables = {
        t.name: data.table(t.name).where(F.col(ITEM_ID_COL) == item_id)
        for t in ITEM_TABLES
    }
    return two_row_ledger(data.replacing(**filtered_tables), policy).orderBy("position")


def two_row_at_risk(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the full two-row ledger for items whose expected quantity is ever negative."""
    return _get_at_risk_ledger(data, policy, _two_row_sum(), before=Lag("quantity"))


def running_at_risk(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the full running ledger for items whose balance is ever negative."""
    return _get_at_risk_ledger(
        data, policy, F.col("so_far"), so_far=RunningSum("quantity")
    )


def compare_risk_methods(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each item's minimum balance by three methods and report which flags a shortage.

    The ledger counts purchases in outer packs but sales in units. `lowest_in_units` converts packs
    to units, so it is the authoritative value.
    """
    pack_sizes = data.stock_items.select(ITEM_ID_COL, pack_size().alias("pack"))
    units = F.col("quantity") * F.when(is_type(PURCHASE), F.col("pack")).otherwise(1)
    entries = _scan_and_filter_items(
        stock_changes(data, replace(policy, in_units=False)).join(
            pack_sizes, ITEM_ID_COL
        ),
        policy,
        before=Lag("quantity"),
        running=RunningSum("quantity"),
        in_units=RunningSum(units),
    )
    min_balances = entries.groupBy(ITEM_ID_COL).agg(
        F.min(_two_row_sum()).alias("lowest_two_row"),
        F.min("running").alias("lowest_running"),
        F.min("in_units").alias("lowest_in_units"),
    )
    risk_status = (
        F.when(F.col("lowest_in_units") < 0, "short")
        .when(F.col("lowest_running") < 0, "short_in_outers")
        .when(F.col("lowest_two_row") < 0, "false_alarm")
        .otherwise("safe")
    )
    return min_balances.withColumn("verdict", risk_status)


def _scan_and_filter_items(
    changes: DataFrame, policy: Policy, **measures: Measure
) -> DataFrame:
    """Compute the measures in ledger order and keep the items that need attention."""
    return scan(
        changes,
        [ITEM_ID_COL],
        LEDGER_ORDER,
        **_build_counter_measures(policy),
        **measures,
    ).where("reasons > 0")


def _get_at_risk_ledger(
    data: Dataset, policy: Policy, balance: Column, **measures: Measure
) -> DataFrame:
    """Build the ledger for items whose `balance`, derived from the measures, is ever negative."""
    changes = stock_changes(data, policy)
    measures = _build_counter_measures(policy) | measures
    at_risk_entries = scan_where_any(
        changes, [ITEM_ID_COL], LEDGER_ORDER, balance < 0, **measures
    )
    return build_ledger(
        at_risk_entries.where("reasons > 0").withColumn(BALANCE, balance),
        data.stock_items,
    )


def _build_counter_measures(policy: Policy) -> dict[str, Measure]:
    """Build `position` (row number) and `reasons` (per-item count of rows that need attention).

    Counting in the same scan avoids a second pass over the order tables.
    """
    return {
        "position": row_position(),
        "reasons": Total(needs_attention(policy).cast("int")),
    }


def _two_row_sum() -> Column:
    return F.col("quantity") + F.zeroifnull("before")
