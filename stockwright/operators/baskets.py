"""Market basket analysis of items that are ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import ceil_div
from stockwright.operators.joins import broadcast_if_small, join_summary, top_n_per_key
from stockwright.session import checkpoint, checkpoint_and_count
from stockwright.sources.layout import ITEM_ID_COL

TILE_ITEMS = 256


def items_ordered_together(
    lines: DataFrame, min_orders: int = 3, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return all item pairs that share at least `min_orders` orders, with exact counts and lift.

    Orders with at most `tile_items` items produce a bounded number of pairs. Larger orders go
    through a prefix filter that defers each item's `min_orders - 1` largest orders. A qualifying
    pair must still co-occur in another order, so deferred orders are never expanded into pairs,
    only probed for candidate pairs found elsewhere.
    """
    order_items = checkpoint(lines.select("order_id", ITEM_ID_COL).dropna().distinct())
    order_sizes, total_orders = checkpoint_and_count(
        order_items.groupBy("order_id").count()
    )
    large_orders = broadcast_if_small(
        order_sizes.toDF("order_id", "size").where(F.col("size") > tile_items)
    )
    large_order_items = checkpoint(order_items.join(large_orders, "order_id"))
    deferred_orders = broadcast_if_small(
        top_n_per_key(
            large_order_items,
            [ITEM_ID_COL],
            [F.desc("size"), "order_id"],
            min_orders - 1,
        )
        .groupBy(ITEM_ID_COL)
        .agg(F.sort_array(F.collect_list("order_id")).alias("aside"))
    )
    prefix_items = (
        order_items.join(large_orders, "order_id", "left")
        .join(deferred_orders, ITEM_ID_COL, "left")
        .withColumn("aside", F.coalesce("aside", F.array()))
        .where(~F.array_contains("aside", F.col("order_id")))
    )
    candidates = _count_pairs(prefix_items, tile_items).where(
        F.col("met") + F.size("aside") >= min_orders
    )
    frequent_pairs = _add_large_order_counts(candidates, large_order_items).where(
        F.col("shared_orders") >= min_orders
    )

    order_counts = order_items.groupBy(ITEM_ID_COL).count()
    for side in "ab":
        side_counts = order_counts.toDF(f"item_{side}", f"orders_{side}")
        frequent_pairs = join_summary(frequent_pairs, side_counts, f"item_{side}")
    order_count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("shared_orders") * float(total_orders) / order_count_product
    return frequent_pairs.select(
        "item_a", "item_b", "shared_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def _count_pairs(order_items: DataFrame, tile_items: int) -> DataFrame:
    """Count co-occurrences (`met`) per item pair, tiling large orders across tasks."""
    num_tiles = ceil_div(F.coalesce("size", F.lit(1)), F.lit(tile_items))
    item_tile = F.pmod(F.xxhash64(ITEM_ID_COL), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))

    def build_join_side(side: str, tile: Column) -> DataFrame:
        tiled_items = order_items.select("order_id", tile, ITEM_ID_COL, "aside")
        return tiled_items.toDF("order_id", "tile", f"item_{side}", f"of_{side}")

    # An explicit count stops AQE from coalescing partitions that are small only before the join.
    num_partitions = int(
        order_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        build_join_side("a", item_tile)
        .repartition(num_partitions, "order_id", "tile")
        .join(build_join_side("b", all_tiles), ["order_id", "tile"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b", F.array_union("of_a", "of_b").alias("aside"))
        .agg(F.count("*").alias("met"))
    )


def _add_large_order_counts(
    candidates: DataFrame, large_order_items: DataFrame
) -> DataFrame:
    """Add the deferred orders that contain both items to each pair's co-occurrence count."""
    probes = candidates.withColumn("order_id", F.explode_outer("aside"))
    for side in "ab":
        membership = large_order_items.select(
            "order_id",
            F.col(ITEM_ID_COL).alias(f"item_{side}"),
            F.lit(True).alias(f"holds_{side}"),
        )
        probes = probes.join(membership, ["order_id", f"item_{side}"], "left")
    shared_order_count = F.max("met") + F.count_if(F.col("holds_a") & F.col("holds_b"))
    return probes.groupBy("item_a", "item_b").agg(
        shared_order_count.alias("shared_orders")
    )
