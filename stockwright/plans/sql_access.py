"""Plans that publish views and functions over Parquet tables and query them with SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.plans.stock import EXAMPLE_FRAGMENT, EXAMPLE_ITEM
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.publish import objects
from stockwright.publish.legacy import publish_legacy_names
from stockwright.session import create_small_dataframe
from stockwright.sources.catalog import Schema
from stockwright.sources.layout import LEDGER_TABLES


def _publish_item_lookups(spark: SparkSession, data_dir: str, policy: Policy) -> Schema:
    schema = Schema.for_one_run(spark, "lookups")
    sources = objects.attach_parquet(schema, data_dir, LEDGER_TABLES)
    objects.publish(schema, sources, policy, only=objects.ITEM_LOOKUPS)
    return schema


def publish_sql_objects(
    spark: SparkSession,
    data_dir: str,
    schema_name: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the six views and four functions to a schema and smoke-test each by name."""
    schema = (
        Schema(spark, schema_name)
        if schema_name
        else Schema.for_one_run(spark, "stock")
    )
    objects.publish(schema, objects.attach_parquet(schema, data_dir), policy)
    return objects.run_smoke_test(schema, EXAMPLE_FRAGMENT, EXAMPLE_ITEM)


def find_item_sql(
    spark: SparkSession,
    data_dir: str,
    fragment: str = EXAMPLE_FRAGMENT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find items by name fragment using the `find_item` SQL table function."""
    schema = _publish_item_lookups(spark, data_dir, policy)
    return schema.sql("SELECT * FROM find_item(?)", args=[fragment])


def find_item_inventory_sql(
    spark: SparkSession,
    data_dir: str,
    fragments: Sequence[str] = (
        EXAMPLE_FRAGMENT,
        "LANTERN",
        "crème",
        "rust",
        "no such thing",
    ),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Look up a batch of name fragments in SQL and return the ledger of each matching item."""
    fragments_df = create_small_dataframe(
        spark, [(f,) for f in dict.fromkeys(fragments)], "fragment string"
    )
    return objects.find_inventories_by_fragment(
        _publish_item_lookups(spark, data_dir, policy), fragments_df
    )


def stock_at_risk_legacy_sql(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Publish the objects under current and legacy names, then query the legacy `stock_at_risk`."""
    schema = Schema.for_one_run(spark, "stock")
    legacy_schema = Schema.for_one_run(spark, "legacy")
    sources = objects.attach_parquet(schema, data_dir)
    objects.publish(schema, sources, policy)
    publish_legacy_names(legacy_schema, schema, sources, policy)
    return legacy_schema.sql("SELECT * FROM stock_at_risk()")
