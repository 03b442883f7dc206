"""Test plans against their reference SQL on sample and edge-case data, and on empty tables."""

import pytest

from stockwright.plans import cross_check
from stockwright.plans.index import discover_plans
from tests.support import assert_matches_sql, query_duckdb, settings, collect_tuples

PLANS = discover_plans()
STATEMENTS = cross_check.render_statements()

SORTED_PLANS = (
    "po_listing",
    "distinct_suppliers",
    "top_suppliers",
    "find_item",
    "find_item_sql",
    "item_inventory",
    "stock_at_risk",
    "stock_at_risk_legacy_sql",
)
EMPTY_INPUT_ROW_COUNTS = {
    "supplier_count": 1,
    "dirty_value_audit": 9,
    "publish_sql_objects": 10,
    "orphan_key_audit": 13,
    "sales_backlog_history": 517,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), sample_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql_on_edge_cases_in_non_utc_timezone(
    spark, awkward_dir, tiny_slices, name
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(
            PLANS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name]
        )


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(spark, empty_dir, name):
    assert len(PLANS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize(
    "name", ["stock_at_risk", "supply_demand_pegging", "shortage_clusters"]
)
def test_plan_recovers_from_executor_loss(spark, awkward_dir, tiny_slices, name):
    jsc = spark.sparkContext._jsc
    cached_before = set(jsc.getPersistentRDDs())
    result_df = PLANS[name](spark, awkward_dir)
    result_df.collect()

    assert set(jsc.getPersistentRDDs()) <= cached_before
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    assert_matches_sql(result_df, awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", SORTED_PLANS)
def test_sorted_plan_preserves_order_across_partitions(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_tuples(PLANS[name](spark, awkward_dir))
    assert actual == query_duckdb(awkward_dir, STATEMENTS[name])[1]
