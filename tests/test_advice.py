"""Tests for shortage advice using worked examples, a brute-force baseline and invariants."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from random import Random

import pytest

from stockwright import Dataset, Policy
from stockwright.functions import forms
from stockwright.functions.text import extract_product
from stockwright.operators import advice, pegging
from stockwright.plans import planning
from stockwright.policy import TODAY
from stockwright.sources.layout import ITEM_ID_COL
from tests.builders import (
    day,
    make_holding,
    make_item,
    make_open_purchases,
    make_open_sales,
)
from tests.support import assert_same_rows, make_dataset, collect_tuples

COMPARED_COLUMNS = (
    "order_line_id",
    "purchase_order_line_id",
    "action",
    "units",
    "ship_date",
    "substitute_id",
)


def test_recommends_least_disruptive_action_for_each_shortage(spark):
    lead_times = {1: 5, 2: 8, 3: 30, 4: 30}
    data = make_dataset(
        spark,
        stock_items=[
            *(
                make_item(n, f"product {n}", lead_time_days=days)
                for n, days in lead_times.items()
            ),
            make_item(5, "eggs (white)"),
            make_item(6, "Eggs (brown)"),
        ],
        stock_holdings=[make_holding(4, 1), make_holding(6, 10)],
        **make_open_sales(
            *((1, n, 4, 5) for n in range(1, 6)), (2, 5, 4, 6), (3, 6, 3, 9)
        ),
        **make_open_purchases((1, 1, 4, 20), (1, 2, 4, 20), (1, 3, 4, 20)),
    )
    assert_same_rows(
        advice.shortage_advice(data).select(*COMPARED_COLUMNS),
        [
            (1, 1, "rush", 4, day(5), None),
            (2, 2, "rush_and_postpone", 4, day(8), None),
            (3, 3, "postpone", 4, day(20), None),
            (4, None, "escalate", 3, None, None),
            # Three of the ten brown eggs are reserved for their own order, leaving seven substitutes.
            (5, None, "substitute", 4, day(5), 6),
            (6, None, "substitute", 3, day(6), 6),
            (6, None, "escalate", 1, None, None),
        ],
    )


def get_egg_advice(spark, spare: int, **orders):
    """Return shortage advice when white eggs cannot be rushed and `spare` brown eggs are in stock."""
    items = [
        make_item(1, "eggs (white)", lead_time_days=90),
        make_item(2, "eggs (brown)"),
    ]
    data = make_dataset(
        spark, stock_items=items, stock_holdings=[make_holding(2, spare)], **orders
    )
    return advice.shortage_advice(data)


def test_limited_substitutes_are_allocated_to_minimize_delay(spark):
    orders = make_open_sales((1, 1, 4, 1), (2, 1, 4, 2), (3, 1, 4, 3))
    orders |= make_open_purchases((1, 1, 4, 2), (2, 1, 4, 40))
    assert_same_rows(
        get_egg_advice(spark, 6, **orders).select(*COMPARED_COLUMNS, "substitute_name"),
        [
            (1, None, "substitute", 4, day(1), 2, "eggs (brown)"),
            (3, None, "substitute", 2, day(3), 2, "eggs (brown)"),
            (3, 2, "postpone", 2, day(40), None, None),
        ],
    )


@pytest.mark.parametrize("spare", [4, 100])
def test_supply_freed_by_substitution_fills_next_order_on_time(spark, spare):
    orders = make_open_sales((1, 1, 4, 1), (2, 1, 4, 35)) | make_open_purchases(
        (1, 1, 4, 30), (2, 1, 4, 40)
    )
    advice_df = get_egg_advice(spark, spare, **orders).select(*COMPARED_COLUMNS)
    assert_same_rows(advice_df, [(1, None, "substitute", 4, day(1), 2)])


def test_substitutes_any_variant_with_spare_stock_and_converts_packs_to_units(spark):
    data = make_dataset(
        spark,
        stock_items=[
            make_item(n, f"eggs ({n})", unit_price=n, quantity_per_outer=6)
            for n in range(5)
        ],
        stock_holdings=[*(make_holding(n, 5) for n in (1, 2, 3)), make_holding(4, 500)],
        **make_open_sales((1, 0, 22, 3), *((1, n, 5, 3) for n in (1, 2, 3))),
        **make_open_purchases((1, 0, 2, 1)),
    )
    advice_df = advice.shortage_advice(data).select(*COMPARED_COLUMNS)
    assert_same_rows(advice_df, [(1, None, "substitute", 10, day(3), 4)])


def test_substitute_allocation_matches_brute_force_optimum(spark):
    def compute_cost(sales: tuple, purchases: list) -> tuple[int, int]:
        """Return (unfilled units, total delay in days), given one (item, day) pair per unit."""
        unfilled_units = delay_days = 0
        for item_id in {n for n, _ in sales}:
            due_days, arrival_days = (
                sorted(d for n, d in lines if n == item_id)
                for lines in (sales, purchases)
            )
            unfilled_units += max(len(due_days) - len(arrival_days), 0)
            delay_days += sum(
                max(b - a, 0)
                for a, b in zip(due_days, arrival_days + [999] * 9, strict=False)
            )
        return unfilled_units, delay_days

    rng, items, sales, purchases, min_costs = Random(2), [], [], [], []
    for base_id in range(0, 90, 3):
        items += [
            make_item(n, f"product {base_id} ({n})")
            for n in range(base_id, base_id + 3)
        ]
        demand, supply = (
            [(base_id + rng.randrange(2), rng.randint(1, 30)) for _ in range(units)]
            for units in (7, rng.randint(4, 8))
        )
        min_costs.append(
            min(
                compute_cost(remaining, supply) for remaining in combinations(demand, 5)
            )
        )
        sales, purchases = sales + demand, purchases + supply

    data = make_dataset(
        spark,
        stock_items=items,
        stock_holdings=[make_holding(n, 2) for n in range(2, 90, 3)],
        **make_open_sales(
            *((order, n, 1, due) for order, (n, due) in enumerate(sales))
        ),
        **make_open_purchases(
            *((order, n, 1, due) for order, (n, due) in enumerate(purchases))
        ),
    )
    rows = advice.shortage_advice(data).collect()
    assert [
        sum(row.units for row in rows if row.action == "escalate"),
        sum(
            row.units * ((row.ship_date or day(999)) - row.due_date).days
            for row in rows
        ),
    ] == [sum(costs) for costs in zip(*min_costs, strict=True)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_no_order_is_delayed_while_stock_is_available(
    spark, request, tiny_slices, folder
):
    data_dir = request.getfixturevalue(folder)
    data = Dataset.from_parquet(spark, data_dir)
    name_col = forms.present("stock_item_name")
    product_by_item = dict(
        collect_tuples(data.stock_items.select(ITEM_ID_COL, extract_product(name_col)))
    )
    advice_rows = planning.shortage_advice(spark, data_dir).collect()
    assert len({row.action for row in advice_rows}) >= 3

    # Daily stock deltas per item, assuming the advice is followed but no purchase is rushed.
    deltas, on_hand = defaultdict(Counter), Counter()
    for line in pegging.build_supply_and_demand(data, Policy(in_units=True)).collect():
        sign = -1 if line.order_type == "SALES" else 1
        deltas[line[ITEM_ID_COL]][max(line.day or date.max, TODAY)] += sign * line.units
        on_hand[line[ITEM_ID_COL]] += line.units * (line.order_type == "ON-HAND")
    for row in advice_rows:
        deltas[row[ITEM_ID_COL]][row.due_date] += row.units
        if row.action == "substitute":
            assert (
                product_by_item[row.substitute_id]
                == product_by_item[row[ITEM_ID_COL]]
                is not None
            )
            deltas[row.substitute_id][TODAY] -= row.units
            on_hand[row.substitute_id] -= row.units
        elif row.action != "escalate":
            deltas[row[ITEM_ID_COL]][
                row.expected_delivery_date or date.max
            ] -= row.units

    def get_balance(item_id: int, as_of: date) -> int:
        return sum(
            units
            for impact_date, units in deltas[item_id].items()
            if impact_date <= as_of
        )

    min_balances = {
        n: min(get_balance(n, as_of) for as_of in {TODAY, *deltas[n]} - {date.max})
        for n in deltas
    }
    assert min(min_balances.values()) >= 0 and min(on_hand.values()) >= 0
    surplus_products = {
        product_by_item[n] for n in deltas if min(min_balances[n], on_hand[n]) > 0
    } - {None}
    for row in advice_rows:
        if row.action not in ("substitute", "rush"):
            assert product_by_item[row[ITEM_ID_COL]] not in surplus_products
            delay_end = row.ship_date or date.max
            delay_dates = (
                as_of
                for as_of in deltas[row[ITEM_ID_COL]]
                if row.due_date <= as_of < delay_end
            )
            assert not any(
                get_balance(row[ITEM_ID_COL], as_of) for as_of in delay_dates
            )
