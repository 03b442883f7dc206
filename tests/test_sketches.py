"""Compare sketch estimates with exact results on edge cases and data large enough to compress."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from stockwright import Dataset
from stockwright.operators import sketches
from stockwright.plans import selling, suppliers, warehouse
from tests.builders import day, make_stock_movement
from tests.support import query_duckdb, query_shared_sql, collect_tuples, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed data with many customers; item 98 and supplier 17 hold a third of the rows."""
    rng = Random(6)

    def sample_skewed_key(hot_key: int, max_key: int) -> int:
        return hot_key if rng.random() < 1 / 3 else int(max_key ** rng.random())

    movements = [
        make_stock_movement(
            n,
            sample_skewed_key(98, 20_000),
            day(-rng.randrange(60)),
            -1,
            rng.randrange(2**40),
        )
        for n in range(60_000)
    ]
    orders = [
        {
            "purchase_order_id": n,
            "supplier_id": sample_skewed_key(17, 30),
            "order_date": str(day(0)),
            "expected_delivery_date": str(day(round(rng.gauss(0, 900)))),
        }
        for n in range(30_000)
    ]
    tables = {"stock_movements": movements + movements[:500], "purchase_orders": orders}
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def distinct_customers_by(data_dir: str, column: str) -> dict[object, set[int]]:
    customers = defaultdict(set)
    for row in query_shared_sql(data_dir, "read_movements"):
        if None not in (row[column], row["customer_id"]) and (row["quantity"] or 0) < 0:
            customers[row[column]].add(row["customer_id"])
    return customers


def test_approx_item_customers_within_tolerance(spark, data_dir):
    exact = {
        item: len(customers)
        for item, customers in distinct_customers_by(data_dir, "stock_item_id").items()
    }
    estimates = dict(collect_tuples(selling.approx_item_customers(spark, data_dir)))
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_28_day_active_customers_within_tolerance(spark, data_dir):
    customers_by_day = distinct_customers_by(data_dir, "day")
    exact = {
        end_date: len(
            set().union(
                *(customers_by_day.get(end_date - timedelta(n), ()) for n in range(28))
            )
        )
        for end_date in customers_by_day
    }
    estimates = dict(collect_tuples(selling.approx_active_customers(spark, data_dir)))
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_stored_sketches_are_compact_and_support_date_range_queries(
    spark, crowded_dir, schema
):
    movements = Dataset.from_parquet(spark, crowded_dir).stock_movements
    sketches_df = schema.replace_table(
        "daily", sketches.build_daily_customer_sketches(movements)
    )
    customers_by_day = distinct_customers_by(crowded_dir, "day")
    exact = len(set().union(*(customers_by_day[day(-n)] for n in range(10, 51))))
    assert collect_tuples(
        sketches.estimate_customers_between(sketches_df, day(-50), day(-10))
    ) == [(pytest.approx(exact, rel=0.05),)]
    assert max(len(sketch) for _, sketch in collect_tuples(sketches_df)) < 9000


def test_approx_lead_time_quantiles_within_rank_error(spark, data_dir):
    lead_times = defaultdict(list)
    for order in query_shared_sql(data_dir, "po_lead_days"):
        if None not in (order["supplier_id"], order["expected_lead_days"]):
            lead_times[order["supplier_id"]].append(order["expected_lead_days"])
    rows = collect_tuples(suppliers.approx_lead_time_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        s: len(values) for s, values in lead_times.items()
    }
    for supplier, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in lead_times[supplier]
            assert (
                sum(days < estimate for days in lead_times[supplier])
                <= (quantile + 0.01) * count
            )
            assert (
                sum(days <= estimate for days in lead_times[supplier])
                >= (quantile - 0.01) * count
            )


def test_approx_heavy_keys_within_error_bounds(spark, data_dir):
    rows = collect_tuples(warehouse.approx_heavy_keys(spark, data_dir))
    for column in sketches.HEAVY_KEY_COLUMNS:
        _, values = query_duckdb(data_dir, f"SELECT {column} FROM stock_movements")
        exact = Counter(value for (value,) in values if value is not None)
        total = exact.total()
        estimates = {key: estimate for name, key, estimate, _ in rows if name == column}
        assert {row[3] for row in rows if row[0] == column} <= {total}
        assert {
            key for key, count in exact.items() if count >= total / 100
        } <= estimates.keys()
        assert all(exact[key] >= total / 200 for key in estimates)
        assert estimates == pytest.approx(
            {key: exact[key] for key in estimates}, abs=total / 200
        )
