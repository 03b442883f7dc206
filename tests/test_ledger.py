"""Tests for the stock ledger and its lookups using hand-computed examples."""

import pytest

from stockwright import Policy
from stockwright.operators import ledger, purchasing, search, shortages
from tests.builders import (
    day,
    make_holding,
    make_item,
    make_open_purchases,
    make_open_sales,
)
from tests.support import assert_same_rows, make_dataset, make_table_df, collect_tuples

ITEM_NAMES = {
    1: "Red ring",
    2: "bored",
    3: "red but plentiful",
    10: "100% red",
    20: "blue_",
}

# Columns: item ID, order type, day offset, quantity, two-row rolling sum, running balance.
EXPECTED_LEDGER = [
    (1, "ON-HAND", 0, 10, 10, 10),
    (1, "SALES", 1, -4, 6, 6),
    (1, "SALES", 3, -8, -12, -2),
    (1, "PURCHASE", 5, 6, -2, 4),
    (2, "ON-HAND", 0, 5, 5, 5),
    (2, "SALES", 2, -3, 2, 2),
    (10, "ON-HAND", 0, 5000, 5000, 5000),
    (10, "PURCHASE", 4, 1, 5001, 5001),
    (20, "PURCHASE", -11, 7, 7, 7),
    (20, "ON-HAND", 0, 20, 27, 27),
    (20, "SALES", 2, -25, -5, 2),
]
COMPARED_COLUMNS = (
    "stock_item_id",
    "order_type",
    "inventory_impact_date",
    "quantity",
    ledger.BALANCE,
)


@pytest.fixture
def data(spark):
    """Build EXPECTED_LEDGER's inputs plus a sale due today, an excluded order and an unknown item's purchase."""
    return make_dataset(
        spark,
        stock_items=[
            make_item(n, name, lead_time_days=3) for n, name in ITEM_NAMES.items()
        ],
        stock_holdings=[
            make_holding(*h) for h in ((1, 10), (2, 5), (3, 1000), (10, 5000), (20, 20))
        ],
        **make_open_sales(
            (1, 1, 4, 1), (2, 1, 8, 3), (3, 2, 3, 2), (3, 20, 25, 2), (4, 2, 99, 0)
        ),
        **make_open_purchases(
            (1, 1, 6, 5), (2, 10, 1, 4), (3, 20, 7, -11), (2074, 2, 9, 1), (4, 77, 1, 1)
        ),
    )


def expected_ledger_rows(balance_index: int, item_ids=ITEM_NAMES) -> list[tuple]:
    return [
        (r[0], r[1], day(r[2]), r[3], r[4 + balance_index])
        for r in EXPECTED_LEDGER
        if r[0] in item_ids
    ]


def test_two_row_ledger(data):
    assert_same_rows(
        ledger.two_row_ledger(data).select(*COMPARED_COLUMNS), expected_ledger_rows(0)
    )


def test_running_ledger(data):
    assert_same_rows(
        ledger.running_ledger(data).select(*COMPARED_COLUMNS), expected_ledger_rows(1)
    )


def test_two_row_at_risk_reports_false_positive_shortage(data):
    two_row_at_risk_df = ledger.two_row_at_risk(data)
    running_at_risk_df = ledger.running_at_risk(data)
    assert_same_rows(
        two_row_at_risk_df.select(*COMPARED_COLUMNS), expected_ledger_rows(0, {1, 20})
    )
    assert_same_rows(
        running_at_risk_df.select(*COMPARED_COLUMNS), expected_ledger_rows(1, {1})
    )


def test_item_inventory_is_sorted_by_date(data):
    assert collect_tuples(
        ledger.item_inventory(data, 20).select(*COMPARED_COLUMNS)
    ) == expected_ledger_rows(0, {20})
    assert ledger.item_inventory(data, 3).isEmpty()


def test_policy_overrides_as_of_date_low_stock_threshold_and_excluded_orders(data):
    policy = Policy(today=day(-1), low_stock=1001, excluded_orders=())
    ledger_df = ledger.running_ledger(data, policy).where("stock_item_id IN (2, 3)")
    assert_same_rows(
        ledger_df.select(*COMPARED_COLUMNS),
        [
            (2, "ON-HAND", day(-1), 5, 5),
            (2, "SALES", day(0), -99, -94),
            (2, "PURCHASE", day(1), 9, -85),
            (2, "SALES", day(2), -3, -88),
            (3, "ON-HAND", day(-1), 1000, 1000),
        ],
    )


def test_rush_candidates_include_purchase_at_lead_time_boundary(data):
    assert collect_tuples(shortages.find_rush_candidates(data)) == [
        (1, 1, 1, 6, day(5), day(3), 3, day(3), 2)
    ]
    assert shortages.find_rush_candidates(data, Policy(today=day(1))).isEmpty()


@pytest.mark.parametrize(
    "fragment, found",
    [("rEd", [1, 10, 2]), ("%", [10]), ("_", [20]), ("\\", []), ("' OR '", [])],
)
def test_find_item_matches_literal_substring_and_sorts_ids_lexicographically(
    data, fragment, found
):
    expected = [(position, n, ITEM_NAMES[n]) for position, n in enumerate(found, 1)]
    assert collect_tuples(search.find_item(data, fragment)) == expected


@pytest.mark.parametrize(
    "pattern, found", [("%", [1, 2, 10, 20]), ("b_%e", [2, 20]), ("\\", [])]
)
def test_find_by_pattern_supports_wildcards(data, pattern, found):
    assert_same_rows(
        search.find_by_pattern(data, pattern), [(n, ITEM_NAMES[n]) for n in found]
    )


def test_average_lead_days_round_half_up_and_are_null_without_orders(spark):
    suppliers_df = make_table_df(
        spark, "purchasing_suppliers", [{"supplier_id": 1}, {"supplier_id": 2}]
    )
    orders = [
        {
            "supplier_id": 1,
            "order_date": "2016-01-05",
            "expected_delivery_date": delivery_date,
        }
        for delivery_date in ("2016-01-07", "2016-01-02", "NULL")
    ]
    averages_df = purchasing.compute_supplier_lead_time(
        suppliers_df, make_table_df(spark, "purchase_orders", orders)
    )
    assert_same_rows(
        averages_df.select("supplier_id", "average_lead_days"), [(1, 3.0), (2, None)]
    )
