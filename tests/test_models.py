"""Test that the models beat naive baselines on held-out data without leaking future data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import fmean

import numpy as np
import pytest

from stockwright import Dataset
from stockwright.functions import forms
from stockwright.models.demand_forecast import forecast_demand
from stockwright.models.receipt_delay import forecast_delays
from stockwright.models.segments import demand_segments
from stockwright.models.stockout_risk import stockout_risk
from stockwright.operators import history, movements
from stockwright.plans import selling, suppliers, warehouse
from tests.builders import make_stock_movement
from tests.support import (
    assert_same_rows,
    make_table_df,
    query_shared_sql,
    collect_tuples,
)

FIRST_WEEK = date(2016, 5, 2)
DELAY_CUTOFF = date(2016, 3, 1)
RISK_CUTOFF = date(2016, 5, 3)

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir"]


def filter_as_of(df, column: str, as_of_date: date):
    return df.where(forms.timestamp_date(column) <= as_of_date)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_demand_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weekly_units = Counter()
    for issue in query_shared_sql(data_dir, "read_issues"):
        weekly_units[
            issue["stock_item_id"], (issue["day"] - FIRST_WEEK).days // 7
        ] += issue["units"]
    known_items = {item for item, week in weekly_units if week < 0}

    forecast_df = selling.demand_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("forecast_units"),
        [
            (i, FIRST_WEEK + timedelta(weeks=w), weekly_units[i, w])
            for i in known_items
            for w in range(4)
        ],
    )
    items, _, predicted, actual = map(
        np.array, zip(*collect_tuples(forecast_df), strict=True)
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(known_items) >= 300:
        naive_forecast = np.array([weekly_units[item, -1] for item in items])
        assert ((predicted - actual) ** 2).sum() < (
            (naive_forecast - actual) ** 2
        ).sum()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_demand_forecast_does_not_leak_future_issues(spark, sample_dir):
    movements_df = Dataset.from_parquet(spark, sample_dir).stock_movements
    past_df = filter_as_of(
        movements_df, movements.OCCURRED_WHEN_COL, FIRST_WEEK - timedelta(1)
    )
    full_df, as_of_df = (
        forecast_demand(movements.get_stock_issues(df), FIRST_WEEK)
        for df in (movements_df, past_df)
    )
    assert_same_rows(full_df.drop("actual_units"), as_of_df.drop("actual_units"))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_receipt_delay_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = {
        o["purchase_order_id"]: o
        for o in query_shared_sql(data_dir, "read_purchase_orders")
    }
    past_delays, expected = [], []
    for line in query_shared_sql(data_dir, "read_purchase_lines"):
        order = orders.get(line["purchase_order_id"])
        receipt_date = line["receipt_date"]
        if not (order and order["order_date"] and order["expected_date"]):
            continue
        delay = receipt_date and (receipt_date - order["expected_date"]).days
        if order["order_date"] >= DELAY_CUTOFF:
            expected.append(
                (line["purchase_order_line_id"], order["supplier_id"], delay)
            )
        elif receipt_date and receipt_date < DELAY_CUTOFF:
            past_delays.append(delay)

    forecast_df = suppliers.receipt_delay_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("predicted_delay"), expected)
    rows = collect_tuples(forecast_df.select("predicted_delay", "actual_delay"))
    assert all(math.isfinite(predicted) for predicted, _ in rows)
    labelled_rows = [
        (predicted, actual) for predicted, actual in rows if actual is not None
    ]
    if len(labelled_rows) >= 300:
        mean_delay = fmean(past_delays)
        baseline_mae = fmean(abs(mean_delay - actual) for _, actual in labelled_rows)
        assert (
            fmean(abs(predicted - actual) for predicted, actual in labelled_rows)
            <= 0.9 * baseline_mae
        )


def test_receipt_delay_forecast_does_not_leak_future_receipts(spark, sample_dir):
    dataset = Dataset.from_parquet(spark, sample_dir)
    lines_df = dataset.purchase_order_lines
    masked_lines_df = lines_df.selectExpr(
        "* EXCEPT (last_receipt_date)",
        f"if(({forms.iso_date.sql('last_receipt_date')}) < '{DELAY_CUTOFF}', last_receipt_date, 'NULL')"
        " AS last_receipt_date",
    )
    full_df, as_of_df = (
        forecast_delays(df, dataset.purchase_orders, dataset.stock_items, DELAY_CUTOFF)
        for df in (lines_df, masked_lines_df)
    )
    assert_same_rows(full_df.drop("actual_delay"), as_of_df.drop("actual_delay"))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_stockout_risk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    balances, stockout_items = {}, set()
    for row in sorted(
        query_shared_sql(data_dir, "stock_balance_history"), key=lambda row: row["day"]
    ):
        days_ahead = (row["day"] - RISK_CUTOFF).days
        if days_ahead <= 0:
            balances[row["stock_item_id"]] = row["closing_balance"]
        elif days_ahead <= 28 and row["closing_balance"] <= 0:
            stockout_items.add(row["stock_item_id"])

    scored_df = warehouse.stockout_risk_model(spark, data_dir)
    expected = [
        (item, units, item in stockout_items)
        for item, units in balances.items()
        if units > 0
    ]
    assert_same_rows(scored_df.drop("risk"), expected)
    risks, labels = map(
        np.array, zip(*collect_tuples(scored_df.select("risk", "ran_out")), strict=True)
    )
    assert ((0 <= risks) & (risks <= 1)).all()
    if min(labels.sum(), (~labels).sum()) >= 10:
        concordance = (
            1 + np.sign(np.subtract.outer(risks[labels], risks[~labels]))
        ) / 2
        assert concordance.mean() >= 0.7


def test_stockout_risk_does_not_leak_future_movements(spark, sample_dir):
    movements_df = Dataset.from_parquet(spark, sample_dir).stock_movements
    past_df = filter_as_of(movements_df, movements.OCCURRED_WHEN_COL, RISK_CUTOFF)
    full_df, as_of_df = (
        stockout_risk(history.balance_history(df), RISK_CUTOFF)
        for df in (movements_df, past_df)
    )
    assert_same_rows(full_df.drop("ran_out"), as_of_df.drop("ran_out"))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_demand_segments(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    monthly_units = defaultdict(lambda: np.zeros(12, int))
    issue_counts = Counter()
    for issue in query_shared_sql(data_dir, "read_issues"):
        if issue["day"].year == 2015:
            monthly_units[issue["stock_item_id"]][issue["day"].month - 1] += issue[
                "units"
            ]
            issue_counts[issue["stock_item_id"]] += 1
    active_items = [item for item, count in issue_counts.items() if count >= 12]

    segments_df = selling.item_demand_segments(spark, data_dir)
    expected = [
        (item, monthly_units[item].sum(), monthly_units[item].argmax() + 1)
        for item in active_items
    ]
    assert_same_rows(segments_df.drop("segment"), expected)
    segment_by_item = dict(
        collect_tuples(segments_df.select("stock_item_id", "segment"))
    )
    assert set(segment_by_item.values()) <= set(range(5))
    if len(active_items) >= 100:
        profiles = np.array(
            [monthly_units[item] / monthly_units[item].sum() for item in active_items]
        )
        segments = np.array([segment_by_item[item] for item in active_items])
        centroids = np.array([profiles[segments == s].mean(axis=0) for s in range(5)])
        squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
        total_sum_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert (
            squared_distances[np.arange(len(active_items)), segments].sum()
            <= 0.75 * total_sum_squares
        )


def test_demand_segments_recover_synthetic_seasonality(spark):
    rng, peak_months = Random(7), (1, 3, 6, 9, 12)
    sales = [
        (item, peak_months[item % 5] if rng.random() < 0.8 else rng.randint(1, 12))
        for item in range(50)
        for _ in range(30)
    ]
    rows = [
        make_stock_movement(n, item, date(2015, month, 9), -1, 1)
        for n, (item, month) in enumerate(sales)
    ]
    segments_df = demand_segments(
        movements.get_stock_issues(make_table_df(spark, "stock_movements", rows)), 2015
    )
    pairs = set(collect_tuples(segments_df.select("peak_month", "segment")))
    assert sorted(peak for peak, _ in pairs) == list(peak_months)
    assert sorted(segment for _, segment in pairs) == list(range(5))


def test_demand_forecast_learns_growth_trend_from_few_items(spark):
    growth_factors = {
        FIRST_WEEK + timedelta(weeks=week): 1.1 ** (week + 30) for week in range(-24, 4)
    }
    rows = [
        make_stock_movement(
            10 * week_start.toordinal() + n, n, week_start, -round(n * factor), 1
        )
        for n in range(1, 6)
        for week_start, factor in growth_factors.items()
    ]
    forecast_df = forecast_demand(
        movements.get_stock_issues(make_table_df(spark, "stock_movements", rows)),
        FIRST_WEEK,
    )
    predicted, actual = (
        forecast_df.groupBy().sum("forecast_units", "actual_units").first()
    )
    assert predicted == pytest.approx(actual, rel=0.1)


def test_stockout_risk_learns_from_few_stockouts(spark):
    # Low-stock items 1 and 2 are each depleted by a single movement, with no prior outflow.
    opening_date = RISK_CUTOFF - timedelta(100)
    recent_date = RISK_CUTOFF - timedelta(10)
    opening_stock = {1: 2, 2: 3, 3: 900, 4: 800}
    rows = [
        make_stock_movement(n, n, opening_date, units)
        for n, units in opening_stock.items()
    ]
    rows += [
        make_stock_movement(5, 1, recent_date, -2),
        make_stock_movement(6, 2, recent_date, -3),
        make_stock_movement(7, 5, recent_date, 2),
    ]
    balances_df = history.balance_history(make_table_df(spark, "stock_movements", rows))
    risk_by_item = dict(
        collect_tuples(
            stockout_risk(balances_df, RISK_CUTOFF).select("stock_item_id", "risk")
        )
    )
    assert risk_by_item[5] > 10 * risk_by_item[3] > 0
