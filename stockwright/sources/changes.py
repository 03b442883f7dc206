"""Detect the rows an export would insert or update before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import filter_by_keys, union_all
from stockwright.session import checkpoint, run_concurrently
from stockwright.sources import records
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import CORE_TABLES, TEXT, Table


def detect_export_changes(dataset: Dataset) -> DataFrame:
    """Return one row per table and id whose latest valid record is `new` or `changed`.

    Values are compared after parsing, so `1,50` equals `1.5` and an empty string equals null. If a
    table has duplicate ids, a column counts as changed only if none of the rows for that id has
    the exported value.
    """
    lines_df = dataset.export_lines
    with records.lines_by_table(lines_df, CORE_TABLES) as lines_by_table:
        change_dfs = run_concurrently(
            lines_df.sparkSession,
            lambda t: _changes(lines_by_table[t], dataset.table(t.name), t),
            CORE_TABLES,
        )
    return union_all(change_dfs)


def _changes(lines_df: DataFrame, existing_df: DataFrame, table: Table) -> DataFrame:
    value_columns = sorted(set(table.columns) - {table.key})
    value_struct = F.struct(
        *(
            F.nullif(c, F.lit("")).alias(c) if table.columns[c] is TEXT else c
            for c in value_columns
        )
    )
    latest_df = table.read(
        records.get_latest_records(records.get_valid_records(lines_df, table), table)
    )
    incoming_df = checkpoint(
        latest_df.select(table.key, *records.EXPORT_ORDER, value_struct.alias("new"))
    )
    matched_df = table.read(filter_by_keys(existing_df, incoming_df.select(table.key)))

    new, old = F.col("new"), F.col("old")
    changed_columns = (
        F.when(~F.bool_or(new[c].eqNullSafe(old[c])), c) for c in value_columns
    )
    key_exists = F.count(old) > 0
    return (
        incoming_df.join(
            matched_df.select(table.key, value_struct.alias("old")), table.key, "left"
        )
        .groupBy(F.col(table.key).alias("row_id"), *records.EXPORT_ORDER)
        .agg(
            F.when(key_exists, "changed").otherwise("new").alias("change"),
            F.when(key_exists, F.concat_ws(",", *changed_columns))
            .otherwise("")
            .alias("changed_columns"),
        )
        .where("change = 'new' OR changed_columns != ''")
        .select(
            F.lit(table.name).alias("table_name"),
            "row_id",
            "change",
            "changed_columns",
            *records.EXPORT_ORDER,
        )
    )
