"""Test name similarity and item co-occurrence against brute-force pairwise comparison."""

import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.operators import baskets, similarity
from stockwright.partitioning import TASK_ROWS_SETTING
from stockwright.plans import quality
from stockwright.sources.layout import ITEM_ID_COL
from tests.builders import make_item
from tests.support import (
    assert_same_rows,
    make_table_df,
    capture_executed_plans,
    settings,
    query_shared_sql,
    collect_tuples,
)


def all_similar_pairs(items: list[dict]) -> dict[tuple[int, int], float]:
    trigrams = {}
    for row in items:
        if row["stock_item_name"] not in (None, "NULL"):
            name = re.sub(" +", " ", row["stock_item_name"].lower()).strip(" ")
            if len(name) >= 3:
                trigrams[row["stock_item_id"]] = {
                    name[i : i + 3] for i in range(len(name) - 2)
                }
    jaccard_scores = {
        (a, b): Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    }
    return {
        pair: float(score)
        for pair, score in jaccard_scores.items()
        if score >= Fraction(4, 5)
    }


def assert_finds_similar_pairs(pairs_df, items: list[dict]) -> None:
    expected = all_similar_pairs(items)
    rows = collect_tuples(pairs_df)
    actual = {(a, b): score for a, b, score in rows}
    missed_pairs = expected.keys() - actual.keys()
    assert expected and len(rows) == len(actual)
    assert actual.items() <= expected.items()
    assert len(missed_pairs) <= math.ceil(0.02 * len(expected))
    assert all(expected[pair] < 1 for pair in missed_pairs)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_finds_similar_names_in_catalogue(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs_df = quality.similar_item_names(spark, data_dir)
    assert_finds_similar_pairs(pairs_df, query_shared_sql(data_dir, "read_items"))


@pytest.mark.parametrize("max_bucket", [2, similarity.MAX_BUCKET_SIZE])
def test_finds_similar_names_with_common_prefix(spark, max_bucket):
    rng = Random(4)
    prefix = "Shipping carton, double wall, 🌿 recycled "
    names = [
        prefix + "".join(rng.choices("abcé", k=rng.randrange(9))) for _ in range(150)
    ]
    edge_cases = [
        None,
        "NULL",
        "ab",
        "AB ",
        "abab",
        " ABABA",
        "x" * 2000 + " end",
        "x" * 3 + "  END",
    ]
    items = [
        make_item(item_id, name) for item_id, name in enumerate(names + edge_cases)
    ]
    pairs_df = similarity.find_similar_names(
        make_table_df(spark, "stock_items", items), max_bucket=max_bucket
    )
    assert_finds_similar_pairs(pairs_df, items)


def test_similarity_join_avoids_broadcast_despite_small_file_size(spark, sample_dir):
    items_df = spark.read.parquet(f"{sample_dir}/stock_items.parquet")
    with settings(spark, {TASK_ROWS_SETTING: "2000"}):
        pairs_df, plans = capture_executed_plans(
            spark, lambda: similarity.find_similar_names(items_df, max_bucket=2)
        )
    assert_finds_similar_pairs(pairs_df, query_shared_sql(sample_dir, "read_items"))
    assert "Join" in plans and "BroadcastExchange" not in plans


def test_bitmap_filter_keeps_pairs_at_similarity_threshold(spark):
    # Each pair shares 8 of its 10 distinct trigrams and has no characters in common with others.
    texts = [
        "".join(chr(0x4E00 + 12 * pair + n) for n in range(12)) for pair in range(100)
    ]
    names = [name for text in texts for name in (text[:-1], text[1:])]
    items = [make_item(item_id, name) for item_id, name in enumerate(names)]
    assert_finds_similar_pairs(
        similarity.find_similar_names(make_table_df(spark, "stock_items", items)), items
    )


@pytest.mark.parametrize("tile_items", [2, 7, baskets.TILE_ITEMS])
def test_items_ordered_together_handles_varied_order_sizes(spark, tile_items):
    rng = Random(5)
    order_sizes = [40, 38, 35, 20, *(rng.randint(1, 5) for _ in range(60))]
    order_items = {
        (order, i)
        for order, n in enumerate(order_sizes)
        for i in rng.sample(range(45), n)
    }
    lines = [*order_items, *rng.sample(sorted(order_items), 30), (None, 1), (3, None)]

    orders_by_item = defaultdict(set)
    for order, item_id in order_items:
        orders_by_item[item_id].add(order)
    expected = []
    for a, b in combinations(range(45), 2):
        count_ab = len(orders_by_item[a] & orders_by_item[b])
        count_a = len(orders_by_item[a])
        count_b = len(orders_by_item[b])
        if count_ab >= 3:
            expected.append(
                (
                    a,
                    b,
                    count_ab,
                    count_a,
                    count_b,
                    count_ab * len(order_sizes) / (count_a * count_b),
                )
            )

    lines_df = make_table_df(
        spark, "sales_order_lines", ({"order_id": o, ITEM_ID_COL: i} for o, i in lines)
    )
    assert_same_rows(
        baskets.items_ordered_together(lines_df, tile_items=tile_items), expected
    )


def test_pairs_for_skewed_name_are_distributed_across_partitions(spark):
    items_df = make_table_df(
        spark, "stock_items", [make_item(n, "the same name") for n in range(4000)]
    )
    partition_counts = collect_tuples(
        similarity.find_similar_names(items_df).groupBy(F.spark_partition_id()).count()
    )
    assert sum(count for _, count in partition_counts) == math.comb(4000, 2)
    assert max(count for _, count in partition_counts) < math.comb(4000, 2) / 3
