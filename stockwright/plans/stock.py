"""Open order reports, the stock ledger and item lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators import ledger, open_orders, search
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL

EXAMPLE_FRAGMENT = "brown eggs"
EXAMPLE_ITEM = 98


def purchase_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open purchase lines with their pack quantities and expected delivery dates."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return open_orders.get_open_purchase_lines(
        dataset.purchase_order_lines, dataset.purchase_orders
    )


def sales_unfilled(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return unpicked sales lines due after today as negative stock changes."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return open_orders.sales_unfilled(
        dataset.sales_order_lines, dataset.sales_orders, policy.today
    )


def stock_ledger(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List each item's stock on hand, open sales and purchases, and two-row expected quantity."""
    return ledger.two_row_ledger(Dataset.from_parquet(spark, data_dir), policy).drop(
        "position"
    )


def stock_ledger_running(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the stock ledger with a cumulative running balance per item."""
    return ledger.running_ledger(Dataset.from_parquet(spark, data_dir), policy).drop(
        "position"
    )


def stock_at_risk(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ledger of items whose two-row quantity goes negative, sorted by ID as a string."""
    at_risk = ledger.two_row_at_risk(Dataset.from_parquet(spark, data_dir), policy)
    return at_risk.orderBy(F.col(ITEM_ID_COL).cast("string"), "position")


def stock_at_risk_running(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ledger of items whose running balance goes negative."""
    return ledger.running_at_risk(Dataset.from_parquet(spark, data_dir), policy)


def risk_method_comparison(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whether each item's shortage warning is real or an artefact of the ledger method."""
    return ledger.compare_risk_methods(Dataset.from_parquet(spark, data_dir), policy)


def item_inventory(
    spark: SparkSession,
    data_dir: str,
    item_id: int = EXAMPLE_ITEM,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one item's stock on hand and expected sales and purchases, ordered by date."""
    return ledger.item_inventory(Dataset.from_parquet(spark, data_dir), item_id, policy)


def find_item(
    spark: SparkSession,
    data_dir: str,
    fragment: str = EXAMPLE_FRAGMENT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find ledger items whose name contains `fragment` (case-insensitive)."""
    return search.find_item(Dataset.from_parquet(spark, data_dir), fragment, policy)


def find_item_wildcard(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "br_wn%egg",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find ledger items whose name matches an unanchored pattern with `_` and `%` wildcards."""
    return search.find_by_pattern(
        Dataset.from_parquet(spark, data_dir), pattern, policy
    )


def find_item_fuzzy(
    spark: SparkSession,
    data_dir: str,
    search_words: Sequence[str] = (
        "lantren",
        "colandar",
        "umbrela",
        "yogurt",
        "jalapeno",
    ),
) -> DataFrame:
    """Find items whose name contains a word within edit distance 2 of a search word."""
    return search.find_fuzzy_matches(
        Dataset.from_parquet(spark, data_dir).stock_items, search_words
    )
