"""Plans that write tables and update them from edits and the incoming export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.maintenance.items import ItemCatalogue, compare_items, version_history
from stockwright.maintenance.ledger import StoredLedger
from stockwright.maintenance.movements import MovementStore
from stockwright.maintenance.sales_mart import build_mart, monthly_revenue
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.session import create_small_dataframe, make_work_folder_path
from stockwright.sources import records, typed_load
from stockwright.sources.catalog import Schema
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL, SUPPLIERS

# (item ID, new name, new colour ID) for the two example items.
EXAMPLE_EDITS = ((204, "Wheat Thins", 18), (98, "Free Range Eggs", 18))
EDITS_SCHEMA = "stock_item_id bigint, stock_item_name string, color_id bigint"


def item_overlay(
    spark: SparkSession,
    data_dir: str,
    edits: Sequence[tuple[int, str, int]] = EXAMPLE_EDITS,
    folder: str | None = None,
) -> DataFrame:
    """Update item names and colours by ID in the stored catalogue and return the result."""
    catalogue = ItemCatalogue(
        spark, folder or make_work_folder_path(spark, "catalogue")
    )
    catalogue.items.initialise(Dataset.from_parquet(spark, data_dir).stock_items)
    catalogue.edit(create_small_dataframe(spark, edits, EDITS_SCHEMA))
    return catalogue.items.read().select(
        ITEM_ID_COL, "stock_item_name", "color_id", "supplier_id", "unit_price"
    )


def item_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert exported items into the stored catalogue and return it with each item's action."""
    dataset = Dataset.from_parquet(spark, data_dir)
    catalogue = ItemCatalogue(
        spark, folder or make_work_folder_path(spark, "catalogue")
    )
    catalogue.items.initialise(dataset.stock_items)
    catalogue.apply_export(dataset.export_lines)
    return compare_items(dataset.stock_items, catalogue.items.read()).select(
        ITEM_ID_COL,
        "stock_item_name",
        "supplier_id",
        "color_id",
        "lead_time_days",
        "unit_price",
        "action",
    )


def item_version_history(
    spark: SparkSession, data_dir: str, schema: Schema | None = None
) -> DataFrame:
    """Write the history of each item's name, colour, lead time and price to `item_versions`."""
    dataset = Dataset.from_parquet(spark, data_dir)
    schema = schema or Schema.for_one_run(spark, "history")
    versions = version_history(dataset.stock_items, dataset.export_lines)
    return schema.replace_table("item_versions", versions)


def ledger_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
) -> DataFrame:
    """Refresh and return the stored running ledger, recomputing only items the export affects."""
    dataset = Dataset.from_parquet(spark, data_dir)
    stored_ledger = StoredLedger(
        spark, folder or make_work_folder_path(spark, "ledger"), policy
    )
    stored_ledger.initialise(dataset)
    stored_ledger.refresh(dataset.export_lines)
    return stored_ledger.read()


def movement_monthly_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load existing and newly exported movements into the typed store; return monthly metrics."""
    dataset = Dataset.from_parquet(spark, data_dir)
    store = MovementStore(spark, folder or make_work_folder_path(spark, "movements"))
    store.add_table(dataset.stock_movements)
    store.add_export(dataset.export_lines)
    return store.monthly_figures()


def supplier_typed_load(
    spark: SparkSession, data_dir: str, schema: Schema | None = None
) -> DataFrame:
    """Cast and write each supplier's latest exported record to `suppliers`; return main columns."""
    schema = schema or Schema.for_one_run(spark, "suppliers")
    snapshot = records.build_current_snapshot(
        Dataset.from_parquet(spark, data_dir).export_lines, SUPPLIERS
    )
    return schema.replace_table(
        "suppliers", typed_load.cast_columns(snapshot, SUPPLIERS)
    ).select(
        "supplier_id",
        "supplier_name",
        "supplier_reference",
        "delivery_method_id",
        F.col("payment_days").cast("int"),
        "delivery_location_lat",
        "delivery_location_long",
    )


def sales_mart(
    spark: SparkSession, data_dir: str, schema_name: str | None = None
) -> DataFrame:
    """Build the sales mart and return revenue and tax by month and customer category."""
    schema = (
        Schema(spark, schema_name) if schema_name else Schema.for_one_run(spark, "mart")
    )
    build_mart(Dataset.from_parquet(spark, data_dir), schema)
    return monthly_revenue(schema)
