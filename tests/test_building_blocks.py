"""Tests for scans, quantiles, joins and connected components against sequential references."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.functions.forms import SUPPORTED_DAY_COUNT
from stockwright.operators import scan as scans
from stockwright.operators.components import connected_components
from stockwright.operators.daily import join_as_of, with_recurrence
from stockwright.operators.edits import apply_edits
from stockwright.operators.joins import broadcast_if_small, join_summary, filter_by_keys
from stockwright.operators.quantiles import MEDIAN, compute_exact_quantiles
from stockwright.operators.scan import (
    LastNonNull,
    Lag,
    RunningSum,
    Total,
    row_position,
    scan,
)
from stockwright.operators.sorted_arrays import with_upper_bound_index
from stockwright.session import create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan, settings, collect_tuples

SCHEMA = "key bigint, day int, value bigint"
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_rows() -> list[tuple]:
    """Generate rows with hot keys 1 and null; a third are duplicates of a single row."""
    rng = Random(0)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(2, 40)]),
            rng.choice([None, *range(9)]),
            rng.choice([None, None, *range(-3, 4)]),
        )
        for _ in range(400)
    ]
    return rng.sample(rows + [(1, 4, 2)] * 200, 600)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def reference_scan(groups: list[list[tuple]]) -> list[tuple]:
    results = []
    for group in groups:
        running_sum = 0
        previous_value = None
        last_non_null = None
        total = sum(value or 0 for _, _, value in group)
        for position, row in enumerate(
            sorted(group, key=lambda r: nulls_first(r[1:])), 1
        ):
            value = row[2]
            running_sum += value or 0
            last_non_null = last_non_null if value is None else value
            results.append(
                (*row, position, running_sum, total, previous_value, last_non_null)
            )
            previous_value = value
    return results


def scan_with_all_measures(df, partition_keys):
    return scan(
        df,
        partition_keys,
        ["day", "value"],
        position=row_position(),
        running=RunningSum("value"),
        total=Total("value"),
        before=Lag("value"),
        latest=LastNonNull("value"),
    )


@pytest.mark.parametrize("slice_rows", [1, 12, 150, 1000])
def test_scan_result_is_independent_of_slice_size(spark, slice_rows):
    rows = make_skewed_rows()
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[0]].append(row)
    with settings(spark, {scans.SLICE_ROWS_SETTING: str(slice_rows)}):
        scanned_df = scan_with_all_measures(
            create_small_dataframe(spark, rows, SCHEMA).repartition(5), ["key"]
        )
        assert_same_rows(scanned_df, reference_scan(list(rows_by_key.values())))


@pytest.mark.parametrize("slice_rows", [12, 1000])
def test_scan_where_any_keeps_entire_group_if_any_row_matches(spark, slice_rows):
    group_sizes = {None: 100, 1: 100, 2: 100, 3: 2, 4: 2}
    value_by_key = {None: 1, 1: 2, 2: 0, 3: 100, 4: None}
    rows = [
        (key, day, value_by_key[key])
        for key, size in group_sizes.items()
        for day in range(size)
    ]
    df = create_small_dataframe(spark, rows, SCHEMA)
    predicate = F.col("so_far") == 100
    with settings(spark, {scans.SLICE_ROWS_SETTING: str(slice_rows)}):
        filtered_df = scans.scan_where_any(
            df, ["key"], ["day"], predicate, so_far=RunningSum("value")
        )
        assert_same_rows(
            filtered_df, [(k, day, n, n * (day + 1)) for k, day, n in rows if n]
        )


def test_scan_without_partition_keys_treats_all_rows_as_one_group(spark, tiny_slices):
    rows = [(0, day, value) for _, day, value in make_skewed_rows()]
    scanned_df = scan_with_all_measures(create_small_dataframe(spark, rows, SCHEMA), [])
    assert_same_rows(scanned_df, reference_scan([rows]))


def test_scan_is_exact_when_slice_boundaries_are_capped(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(scans, "MAX_CUTS", 3)
    rows = [(1, day, value) for _, day, value in make_skewed_rows()]
    scanned_df = scan_with_all_measures(
        create_small_dataframe(spark, rows, SCHEMA), ["key"]
    )
    assert_same_rows(scanned_df, reference_scan([rows]))


def test_scan_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(40_000).select(
        F.lit(98).alias("key"), F.lit(1).alias("day")
    )
    with settings(spark, {**NO_COALESCING, scans.SLICE_ROWS_SETTING: "200"}):
        scanned_df = scan(duplicates_df, ["key"], ["day"], position=row_position())
        partition_stats_df = scanned_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("position")
        )
        _, partition_sizes, position_sums = zip(
            *collect_tuples(partition_stats_df), strict=True
        )
    assert max(partition_sizes) < 40_000 / 4
    assert sum(position_sums) == 40_000 * 40_001 // 2


def test_row_numbers_follow_global_sort_order(spark):
    rows = make_skewed_rows()
    with settings(spark, NO_COALESCING):
        df = create_small_dataframe(spark, rows, SCHEMA).repartition(5)
        numbered_rows = collect_tuples(scans.sort_and_number(df, "key", "day", "value"))
    assert numbered_rows == [
        (n, *row) for n, row in enumerate(sorted(rows, key=nulls_first), 1)
    ]


def test_quantiles_are_exact(spark, tiny_slices):
    rng = Random(1)
    values_by_key = {size: rng.choices(range(90), k=size) for size in (1, 2, 10, 500)}
    counts = Counter(
        (key, value) for key, values in values_by_key.items() for value in values
    )
    histogram_df = create_small_dataframe(
        spark,
        [(*pair, n) for pair, n in counts.items()],
        "key int, value int, count bigint",
    )
    probabilities = {"least": Fraction(0), "median": MEDIAN, "high": Fraction(9, 10)}

    def get_expected_quantiles(values: list[int]) -> list[int]:
        return [
            sorted(values)[max(math.ceil(len(values) * p), 1) - 1]
            for p in probabilities.values()
        ]

    expected = [
        (key, len(values), *get_expected_quantiles(values))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(histogram_df, ["key"], "value", **probabilities),
        expected,
    )


def test_upper_bound_index_matches_bisect_right_across_array_lengths(spark):
    arrays = [None, *([n // 2 * 2 for n in range(size)] for size in range(10))]
    rows = [(array, value) for array in arrays for value in (None, *range(-1, 10))]
    df = create_small_dataframe(spark, rows, "sorted array<int>, value int")
    assert collect_tuples(
        with_upper_bound_index(df, "passed", "sorted", "value", longest=9)
    ) == [
        (array, value, 0 if value is None else bisect_right(array or [], value))
        for array, value in rows
    ]


def test_as_of_join_only_matches_backward_across_supported_date_range(spark):
    min_date = date(1900, 1, 1)
    max_date = date(2099, 12, 31)
    assert min_date + timedelta(SUPPORTED_DAY_COUNT - 1) == max_date
    dense_rows = [(1, min_date + timedelta(n), n) for n in range(SUPPORTED_DAY_COUNT)]
    sparse_rows = [(2, date(2016, 1, 10), 10), (2, date(2016, 1, 20), 20)]
    prices_df = create_small_dataframe(
        spark, dense_rows + sparse_rows, "stock_item_id bigint, day date, price int"
    )
    expected = [
        (1, min_date, 0),
        (1, max_date, SUPPORTED_DAY_COUNT - 1),
        *(
            (2, date(2016, 1, d), price)
            for d, price in {9: None, 10: 10, 19: 10, 21: 20}.items()
        ),
        (2, None, None),
        (3, max_date, None),
        (None, max_date, None),
    ]
    left_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "stock_item_id bigint, day date"
    )
    assert_same_rows(join_as_of(left_df, prices_df, "price"), expected)


def test_filter_by_keys_avoids_shuffle(spark, joins_as_at_scale):
    filtered_df = filter_by_keys(
        spark.range(1000),
        create_small_dataframe(spark, [(7,), (7,), (-1,)], "id bigint"),
    )
    assert collect_tuples(filtered_df) == [(7,)]
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)


def test_broadcast_if_small_respects_limit(spark):
    large_df = spark.range(1000)
    small_df = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(
            large_df.join(broadcast_if_small(small_df), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            large_df.join(broadcast_if_small(small_df, limit=50), "id")
        )


def test_join_summary_allows_skew_join_optimization(spark, joins_as_at_scale):
    join_key = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    )
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("value")
    )
    assert "skew=true" in get_executed_plan(
        join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    )


def test_connected_components_handles_chains_stars_and_singletons(
    spark, joins_as_at_scale
):
    rng = Random(2)
    chain = rng.sample(range(1000, 1400), 400)
    expected_components = [set(chain), set(range(300)), {-5}, {2**60, 2**60 + 1}]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((7, leaf) for leaf in range(300)),
        (-5, -5),
        *[(2**60 + 1, 2**60)] * 3,
    ]
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}):
        labels = collect_tuples(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == sum(map(len, expected_components))
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        expected_components, key=min
    )


def test_apply_edits_updates_matching_rows_and_preserves_the_rest(spark):
    schema = "id string, name string, colour string"
    df = create_small_dataframe(
        spark, [("1", "a", "2"), ("1", "b", None), ("2", " c", "3")], schema
    )
    edits_df = create_small_dataframe(
        spark, [(1, None), (9, 18)], "id bigint, colour bigint"
    )
    edited_df = apply_edits(df, edits_df, "id")
    assert edited_df.dtypes == df.dtypes
    assert_same_rows(edited_df, [("1", "a", None), ("1", "b", None), ("2", " c", "3")])


@pytest.mark.parametrize(
    "edits, schema, complaint",
    [
        ([(1, 2), (1, 3)], "id bigint, n int", "only one edit"),
        ([], "id int, x int", "no columns"),
    ],
)
def test_apply_edits_rejects_duplicate_keys_and_unknown_columns(
    spark, edits, schema, complaint
):
    df = create_small_dataframe(spark, [(1, 1)], "id bigint, n int")
    with pytest.raises(ValueError, match=complaint):
        apply_edits(df, create_small_dataframe(spark, edits, schema), "id")


def test_recurrence_handles_long_series(spark):
    range_df = spark.range(70_000)
    daily_df = range_df.selectExpr(
        "98 AS stock_item_id", "date_from_unix_date(id) AS day", "id"
    )
    initial_value = F.lit(0).cast("bigint")
    running_sum_df = with_recurrence(
        daily_df, "sum", initial_value, lambda acc, row: acc + row["id"]
    )
    assert running_sum_df.where("sum = id * (id + 1) DIV 2").count() == 70_000
