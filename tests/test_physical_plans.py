"""Test scans, shuffles and broadcasts in the physical plans of the core queries."""

import re

from pyspark.sql import functions as F

from stockwright import Dataset
from stockwright.operators import ledger, movements
from stockwright.plans import planning, stock, suppliers
from stockwright.publish import objects
from tests.support import get_executed_plan, settings, collect_tuples

FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "10000"}


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_open_sales_lines_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_executed_plan(stock.sales_unfilled(spark, sample_dir))
    (lines_scan,), (orders_scan,) = find_file_scans(
        plan, "sales_order_lines"
    ), find_file_scans(plan, "sales_orders")
    assert "EqualTo(picking_completed_when,NULL)" in lines_scan
    assert "unit_price" not in lines_scan and "comments" not in orders_scan


def test_item_inventory_pushes_down_item_filter(spark, sample_dir, schema):
    objects.publish(schema, objects.attach_parquet(schema, sample_dir))
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_executed_plan(schema.sql("SELECT * FROM item_inventory(204)"))
    for table in ledger.ITEM_TABLES:
        scans = find_file_scans(plan, table.name)
        assert scans and all("EqualTo(stock_item_id,204)" in scan for scan in scans)


def test_published_ledger_scans_sales_order_lines_once(spark, sample_dir, schema):
    objects.publish(schema, objects.attach_parquet(schema, sample_dir))
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_executed_plan(schema.sql("SELECT * FROM stock_at_risk()"))
    assert (
        len(set(re.findall(r"FileScan parquet \S+sales_order_lines\[[^]]*", plan))) == 1
    )


def test_ledger_uses_one_window_shuffle_and_no_global_sort(spark, sample_dir):
    dataset = Dataset.from_parquet(spark, sample_dir)
    pre_checkpoint_plan = get_executed_plan(ledger.stock_changes(dataset))
    assert pre_checkpoint_plan.count("FileScan") == 5
    plan = pre_checkpoint_plan + get_executed_plan(
        stock.stock_ledger(spark, sample_dir)
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "rangepartitioning" not in plan and "SinglePartition" not in plan


def test_stock_at_risk_scans_ledger_once(spark, sample_dir):
    plan = get_executed_plan(stock.stock_at_risk_running(spark, sample_dir))
    assert (
        plan.count("Scan ExistingRDD") == plan.count("Exchange hashpartitioning") == 1
    )
    assert "ReusedExchange" not in plan


def test_rush_candidates_do_not_rescan_order_tables(spark, sample_dir):
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_executed_plan(planning.rush_candidates(spark, sample_dir))
    assert plan.count("FileScan") == len(find_file_scans(plan, "stock_items")) == 1
    assert plan.count("Window [") == 1


def test_lead_days_need_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        suppliers.po_lead_days(spark, sample_dir)
    )


def test_enrichment_uses_skew_join_without_forcing_broadcast(
    spark, sample_dir, joins_as_at_scale
):
    dataset = Dataset.from_parquet(spark, sample_dir)
    use_hot_key = F.col(movements.MOVEMENT_ID_COL) % 3 == 0
    skewed_df = dataset.stock_movements.withColumn(
        "stock_item_id", F.when(use_hot_key, 98).otherwise(F.col("stock_item_id"))
    )
    plan = get_executed_plan(
        movements.enrich_movements(dataset.replacing(stock_movements=skewed_df))
    )
    assert "Broadcast" not in plan
    assert re.search(r"skew=true\) \[stock_item_id", plan)


def test_enrichment_avoids_sort_and_distributes_null_join_keys(
    spark, sample_dir, joins_as_at_scale
):
    dataset = Dataset.from_parquet(spark, sample_dir)
    join_keys = [c for c in dataset.stock_movements.columns[1:] if c.endswith("_id")]
    keep_keys = F.col(movements.MOVEMENT_ID_COL) % 10 == 0
    sparse_df = dataset.stock_movements.withColumns(
        {c: F.when(keep_keys, F.col(c)) for c in join_keys}
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = movements.enrich_movements(
            dataset.replacing(stock_movements=sparse_df)
        )
        plan = get_executed_plan(enriched_df)
        partition_counts = [
            count
            for _, count in collect_tuples(
                enriched_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert "Sort" not in plan
    assert max(partition_counts) < sum(partition_counts) / 3
