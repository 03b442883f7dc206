"""Shortage mitigation: expediting purchases, finding substitutes and clustering related shortages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import lead_time_days
from stockwright.functions.text import extract_product
from stockwright.operators import ledger
from stockwright.operators.components import connected_components
from stockwright.operators.joins import join_summary, top_n_per_key, union_all
from stockwright.operators.scan import RunningSum, scan
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.session import checkpoint
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL


def find_rush_candidates(
    dataset: Dataset, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find purchase lines due after an item's first shortage whose lead time allows arrival by then."""
    today = F.lit(policy.today)
    changes = ledger.stock_changes(dataset, policy)
    entries = scan(
        changes, [ITEM_ID_COL], ledger.LEDGER_ORDER, balance=RunningSum("quantity")
    )
    expeditable_items = (
        entries.where("balance < 0")
        .groupBy(ITEM_ID_COL)
        .agg(F.min("inventory_impact_date").alias("first_short_date"))
        .join(dataset.stock_items.select(ITEM_ID_COL, lead_time_days()), ITEM_ID_COL)
        .where(
            F.col("lead_time_days").between(0, F.datediff("first_short_date", today))
        )
    )
    # Purchases don't need the running balance, so they are read directly from the scan's checkpoint.
    purchases = entries.where(ledger.is_type(ledger.PURCHASE)).selectExpr(
        "order_line_id AS purchase_order_line_id",
        "order_id AS purchase_order_id",
        ITEM_ID_COL,
        "quantity",
        "inventory_impact_date AS expected_delivery_date",
    )
    return (
        join_summary(purchases, expeditable_items, ITEM_ID_COL)
        .where(F.col("expected_delivery_date") > F.col("first_short_date"))
        .select(
            "purchase_order_line_id",
            "purchase_order_id",
            ITEM_ID_COL,
            "quantity",
            "expected_delivery_date",
            "first_short_date",
            "lead_time_days",
            F.date_add(today, "lead_time_days").alias("earliest_date"),
            F.datediff("expected_delivery_date", "first_short_date").alias(
                "days_to_advance"
            ),
        )
        .distinct()
    )


def find_substitutes(
    short_items: DataFrame, items: DataFrame, holdings: DataFrame, top_n: int = 3
) -> DataFrame:
    """For each short item, return the `top_n` in-stock variants of its product closest in price.

    The candidates per item are bounded regardless of the number of variants: those at the nearest
    prices above and below, plus those with the lowest IDs as a fallback when a price is null.
    """
    on_hand = holdings.select(
        ITEM_ID_COL, forms.integer("quantity_on_hand").alias("on_hand")
    )
    variants = checkpoint(
        items.select(
            ITEM_ID_COL,
            extract_product(forms.present("stock_item_name")).alias("product"),
            forms.dec2("unit_price").alias("price"),
        )
        .where(F.isnotnull("product"))
        .join(on_hand, ITEM_ID_COL, "left")
        .join(
            short_items.select(ITEM_ID_COL, F.lit(True).alias("short")),
            ITEM_ID_COL,
            "left",
        )
        .where(F.col("short") | (F.col("on_hand") > 0))
    )
    short_variants = variants.where("short").select(ITEM_ID_COL, "product", "price")
    substitutes = variants.where(F.isnull("short")).select(
        "product", "price", F.struct(ITEM_ID_COL, "on_hand", "price").alias("offer")
    )
    id_ordering = [F.col("offer")[ITEM_ID_COL]]
    fallback_substitutes = top_n_per_key(
        substitutes, ["product"], id_ordering, top_n
    ).select("product", "offer")
    substitutes_per_price = top_n_per_key(
        substitutes, ["product", "price"], id_ordering, top_n
    )
    candidates = union_all(
        [
            join_summary(short_variants, fallback_substitutes, "product").select(
                ITEM_ID_COL, "price", "offer"
            ),
            _join_nearest_prices(short_variants, substitutes_per_price, top_n),
        ]
    )
    price_gaps = candidates.select(
        ITEM_ID_COL,
        F.col("offer")[ITEM_ID_COL].alias("substitute_id"),
        F.col("offer.on_hand").alias("substitute_on_hand"),
        F.abs(F.col("price") - F.col("offer.price"))
        .cast("decimal(18,2)")
        .alias("price_gap"),
    )
    deduplicated = price_gaps.repartition(ITEM_ID_COL).distinct()
    top_substitutes = top_n_per_key(
        deduplicated,
        [ITEM_ID_COL],
        [F.asc_nulls_last("price_gap"), "substitute_id"],
        top_n,
    )
    return top_substitutes.select(
        ITEM_ID_COL, "position", "substitute_id", "substitute_on_hand", "price_gap"
    )


def _join_nearest_prices(
    short_variants: DataFrame, substitutes: DataFrame, num_levels: int
) -> DataFrame:
    """Join each short item to same-product substitutes within `num_levels` price levels either way."""
    priced_variants = union_all([short_variants, substitutes]).where(
        F.isnotnull("price")
    )
    level_start_flag = (F.col("position") == 1).cast("int")
    with_price_level = scan(
        priced_variants,
        ["product"],
        ["price", "position"],
        level=RunningSum(level_start_flag),
    )
    nearby_level = F.explode(
        F.sequence(F.col("level") - (num_levels - 1), F.col("level") + num_levels)
    )
    substitutes_by_level = with_price_level.where(F.isnotnull("offer")).select(
        "product", "level", "offer"
    )
    return (
        with_price_level.where(F.isnull("offer"))
        .select(ITEM_ID_COL, "product", "price", nearby_level.alias("level"))
        .join(substitutes_by_level, ["product", "level"])
        .select(ITEM_ID_COL, "price", "offer")
    )


def shortage_clusters(dataset: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Group short items into connected components, linking items that block the same order."""
    short_lines = checkpoint(
        ledger.running_entries(dataset, policy)
        .where(ledger.is_type(ledger.SALES) & (F.col(ledger.BALANCE) < 0))
        .select("order_id", ITEM_ID_COL)
        .distinct()
        .join(dataset.stock_items, ITEM_ID_COL, "semi")
    )
    # Linking each item to its order's minimum item ID gives the same components as linking all pairs.
    min_item_per_order = short_lines.groupBy("order_id").agg(
        F.min(ITEM_ID_COL).alias("node")
    )
    edges = (
        join_summary(short_lines, min_item_per_order, "order_id")
        .select(ITEM_ID_COL, "node")
        .toDF("a", "b")
    )
    members = checkpoint(
        connected_components(edges).join(
            min_item_per_order.groupBy("node").count(), "node", "left"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_items"),
        F.sum("count").alias("cluster_orders"),
    )
    return join_summary(members, clusters, "component").select(
        F.col("node").alias(ITEM_ID_COL),
        "cluster_id",
        "cluster_items",
        "cluster_orders",
    )
