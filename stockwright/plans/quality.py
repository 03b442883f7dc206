"""Data quality reports for the loaded tables and the incoming export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import audits, similarity
from stockwright.sources import changes, inspection, typed_load
from stockwright.sources.catalog import Schema
from stockwright.sources.dataset import Dataset


def dirty_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unparseable values in the columns used by the stock views."""
    return audits.dirty_values(Dataset.from_parquet(spark, data_dir))


def dirty_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with unparseable dates, with the corrected date where only the format is wrong."""
    return audits.dirty_dates(Dataset.from_parquet(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys, which silently drop rows or names from the stock views."""
    return audits.orphan_keys(Dataset.from_parquet(spark, data_dir))


def movement_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate invoice numbers and the join fan-out they cause in enriched movements."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return audits.repeated_invoices(dataset.sales_invoices, dataset.stock_movements)


def similar_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue entries with near-identical names, which may be duplicates."""
    return similarity.find_similar_names(
        Dataset.from_parquet(spark, data_dir).stock_items
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift and records with the wrong field count for each export file."""
    return inspection.detect_header_drift(
        Dataset.from_parquet(spark, data_dir).export_lines
    )


def export_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows the export would insert and the columns it would update."""
    return changes.detect_export_changes(Dataset.from_parquet(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column from its values alone."""
    return inspection.infer_forms(Dataset.from_parquet(spark, data_dir).export_lines)


def csv_rejects(
    spark: SparkSession, data_dir: str, schema: Schema | None = None
) -> DataFrame:
    """Write and return the records rejected by a typed load, so they can be fixed at the source."""
    schema = schema or Schema.for_one_run(spark, "rejects")
    validated_records = typed_load.validate_records(
        Dataset.from_parquet(spark, data_dir).export_lines
    )
    return schema.replace_table(
        typed_load.REJECTS_TABLE, typed_load.rejects(validated_records)
    )
