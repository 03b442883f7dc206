"""Tests for ship-complete allocation against a sequential reference implementation."""

from collections import Counter, defaultdict
from random import Random

import pytest

from stockwright.operators import allocation, open_orders
from stockwright.operators.scan import SLICE_ROWS_SETTING
from stockwright.plans import planning
from stockwright.policy import TODAY
from tests.builders import day, make_holding, make_open_sales
from tests.support import assert_same_rows, make_dataset, settings, query_shared_sql


def allocate_sequentially(
    lines: list[tuple], on_hand: dict[int, int | None]
) -> list[tuple]:
    """Allocate stock to whole orders by due date; each line is (order, item, units, due date)."""
    stock = Counter({item: max(units or 0, 0) for item, units in on_hand.items()})
    demand_by_order = defaultdict(Counter)
    for order, item, units, due_date in lines:
        demand_by_order[due_date, order][item] += units
    allocations = []
    for (due_date, order), demand in sorted(demand_by_order.items()):
        short_items = [item for item, units in demand.items() if units > stock[item]]
        if not short_items:
            stock.subtract(demand)
        allocations.append(
            (
                order,
                due_date,
                demand.total(),
                not short_items,
                min(short_items, default=None),
            )
        )
    return allocations


def assert_matches_sequential_allocation(
    spark, lines: list[tuple], on_hand: dict[int, int]
) -> None:
    data = make_dataset(
        spark,
        stock_holdings=[make_holding(*h) for h in on_hand.items()],
        **make_open_sales(*lines)
    )
    open_lines_df = open_orders.sales_unfilled(
        data.sales_order_lines, data.sales_orders, TODAY
    )
    expected = allocate_sequentially(
        [(*line[:3], day(line[3])) for line in lines], on_hand
    )
    assert_same_rows(
        allocation.ship_complete(open_lines_df, data.stock_holdings), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_plan_matches_sequential_allocation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    deduplicated_lines = {
        line["order_line_id"]: line
        for line in query_shared_sql(data_dir, "sales_unfilled")
    }
    lines = [
        (
            line["order_id"],
            line["stock_item_id"],
            -line["quantity"],
            line["inventory_impact_date"],
        )
        for line in deduplicated_lines.values()
        if line["stock_item_id"] is not None and (line["quantity"] or 0) < 0
    ]
    holdings = query_shared_sql(data_dir, "read_holdings")
    expected = allocate_sequentially(
        lines, {h["stock_item_id"]: h["quantity_on_hand"] for h in holdings}
    )
    assert {released for _, _, _, released, _ in expected} == {True, False}
    assert_same_rows(planning.ship_complete_allocation(spark, data_dir), expected)


def test_allocates_orders_competing_for_hot_item_across_multiple_passes(spark):
    rng = Random(3)
    lines = [
        (order, rng.choice([98, rng.randrange(12)]), rng.randint(1, 6), 1 + order % 7)
        for order in range(90)
        for _ in range(rng.randint(1, 3))
    ]
    on_hand = {98: 120, 0: -4, **{item: rng.randint(0, 15) for item in range(2, 12)}}
    with settings(spark, {SLICE_ROWS_SETTING: "30"}):
        assert_matches_sequential_allocation(spark, lines, on_hand)


def test_allocates_chain_of_dependent_orders(spark):
    lines = [(order, item, 1, 1) for order in range(20) for item in (order, order + 1)]
    with settings(spark, {SLICE_ROWS_SETTING: "16"}):
        assert_matches_sequential_allocation(spark, lines, dict.fromkeys(range(21), 1))
