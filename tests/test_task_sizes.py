"""Test that shuffle partition counts scale with table size despite a low session default."""

import re

import pytest

from stockwright import Dataset
from stockwright.partitioning import TASK_ROWS_SETTING
from stockwright.plans import cross_check
from stockwright.plans.index import discover_plans
from tests.support import assert_matches_sql, capture_executed_plans, settings

TASK_ROWS = 1000

# For each plan, map the leading key of each large shuffle to a table that feeds that shuffle.
SHUFFLES = {
    "shipment_matching": {
        "order_line_id": "sales_order_lines",
        "stock_item_transaction_id": "stock_movements",
        "order_id": "sales_orders",
    },
    "moving_average_cost": {
        "purchase_order_line_id": "purchase_order_lines",
        "stock_item_transaction_id": "stock_movements",
        "stock_item_id": "stock_movements",
    },
    "stock_balance_history": {"stock_item_transaction_id": "stock_movements"},
}


@pytest.mark.parametrize("name", SHUFFLES)
def test_shuffle_partitions_scale_with_row_count(spark, sample_dir, name):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2", TASK_ROWS_SETTING: str(TASK_ROWS)}
    ):
        result, executed_plans = capture_executed_plans(
            spark, lambda: discover_plans()[name](spark, sample_dir)
        )
    assert_matches_sql(result, sample_dir, cross_check.render_statements()[name])
    for key, table in SHUFFLES[name].items():
        partition_counts = re.findall(
            rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)", executed_plans
        )
        row_count = Dataset.from_parquet(spark, sample_dir).table(table).count()
        assert row_count <= min(map(int, partition_counts)) * TASK_ROWS
