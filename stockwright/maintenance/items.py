"""The persisted item catalogue and its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.edits import apply_edits
from stockwright.operators.joins import union_all
from stockwright.operators.scan import Lag, Total, row_position, scan
from stockwright.sources import records
from stockwright.sources.dataset import LINES_SCHEMA
from stockwright.sources.layout import ITEM_ID_COL, STOCK_ITEMS
from stockwright.sources.tables import KeyedTable


class ItemCatalogue:
    """An item table stored in `folder`, with edits and exports merged in by id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.items = KeyedTable(
            spark, f"{folder}/items", STOCK_ITEMS.schema, [ITEM_ID_COL]
        )
        self.unsound_lines = KeyedTable(
            spark, f"{folder}/unsound_lines", LINES_SCHEMA, records.EXPORT_ORDER
        )

    def edit(self, edits: DataFrame) -> int:
        """Update the columns in `edits` for matching ids and return the number of changed items.

        Unknown ids are ignored, and only changed items are written.
        """
        matched_items = self.items.read().join(edits, ITEM_ID_COL, "semi")
        return self.items.merge(apply_edits(matched_items, edits, ITEM_ID_COL))

    def apply_export(self, export_lines: DataFrame) -> int:
        """Upsert the latest valid record for each id and return the number of changed items."""
        valid_records, rejected_lines = records.split_valid_and_rejected(
            export_lines, STOCK_ITEMS
        )
        self.unsound_lines.merge(rejected_lines)
        latest_records = records.get_latest_records(valid_records, STOCK_ITEMS).select(
            *STOCK_ITEMS.columns
        )
        return self.items.merge(latest_records)


def compare_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each item in `after` with its merge `action`: inserted, updated or unchanged."""
    row_struct = F.struct(*STOCK_ITEMS.columns)
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(ITEM_ID_COL, row_struct.alias("before")), ITEM_ID_COL, "left"
    )
    return joined.withColumn("action", action).drop("before")


def version_history(items: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's name, colour, lead time and price.

    Returns one row per version, with its validity range given by `from_file` and `to_file`.
    """
    tracked_columns = F.struct(
        "stock_item_name",
        "color_id",
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        "unit_price",
    )
    # A stored item has a null file path, so it sorts before all of its exported records.
    all_records = union_all(
        [items, records.get_valid_records(export_lines, STOCK_ITEMS)]
    )
    states = STOCK_ITEMS.read(all_records).select(
        ITEM_ID_COL, *records.EXPORT_ORDER, tracked_columns.alias("tracked")
    )
    changes = (
        scan(
            states,
            [ITEM_ID_COL],
            records.EXPORT_ORDER,
            state=row_position(),
            before=Lag("tracked"),
        )
        .where(~F.col("tracked").eqNullSafe(F.col("before")))
        .select(
            ITEM_ID_COL, "file_path", "tracked", (-F.col("state")).alias("newest_first")
        )
    )
    versions = scan(
        changes,
        [ITEM_ID_COL],
        ["newest_first"],
        from_last=row_position(),
        versions=Total(F.lit(1)),
        to_file=Lag("file_path"),
    )
    return versions.select(
        ITEM_ID_COL,
        (F.col("versions") - F.col("from_last") + 1).cast("int").alias("version"),
        "tracked.*",
        F.col("file_path").alias("from_file"),
        "to_file",
        (F.col("from_last") == 1).alias("is_current"),
    )
