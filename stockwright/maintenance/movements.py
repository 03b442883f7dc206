"""A typed, deduplicated store of stock movements, partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.dates import format_month
from stockwright.functions.quantities import total
from stockwright.operators.joins import filter_by_keys
from stockwright.operators.movements import MOVEMENT_ID_COL, OCCURRED_WHEN_COL
from stockwright.session import checkpoint, create_small_dataframe
from stockwright.sources import records, storage
from stockwright.sources.layout import ITEM_ID_COL, STOCK_MOVEMENTS

UNKNOWN_MONTH = "unknown"
STORE_SCHEMA = f"{STOCK_MOVEMENTS.typed_schema}, source_file string, month string"


class MovementStore:
    """An append-only store of movements in `folder/month=yyyy-MM`. Only new ids are inserted.

    Loads are idempotent: a rerun, even after a partial failure, appends only the missing rows.
    Partitions with no new rows are not written to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add_table(self, movements: DataFrame) -> None:
        """Append new rows from a movements table, deduplicated by id."""
        deduplicated = _parse_movements(movements).dropDuplicates([MOVEMENT_ID_COL])
        self._add_new(
            deduplicated.withColumn("source_file", F.lit(None).cast("string")),
            self.read(),
        )

    def add_export(self, export_lines: DataFrame) -> None:
        """Append new valid records from an export, keeping the earliest record for each id."""
        earliest_records = records.get_earliest_records(
            records.get_valid_records(export_lines, STOCK_MOVEMENTS), STOCK_MOVEMENTS
        )
        incoming = checkpoint(
            _parse_movements(earliest_records).withColumnRenamed(
                "file_path", "source_file"
            )
        )
        self._add_new(
            incoming.drop("line_no"),
            filter_by_keys(self.read(), incoming.select(MOVEMENT_ID_COL)),
        )

    def read(self) -> DataFrame:
        """Read the stored movements. Filtering on `month` enables partition pruning."""
        if not storage.glob(self.spark, self.folder, "month=*"):
            return create_small_dataframe(self.spark, [], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(
            storage.literal(self.folder)
        )

    def monthly_figures(self) -> DataFrame:
        """Return the movement count, count from exports, distinct items and net quantity by month."""
        return (
            self.read()
            .groupBy("month")
            .agg(
                F.count("*").alias("movement_count"),
                F.count("source_file").alias("added_count"),
                F.count_distinct(ITEM_ID_COL).alias("item_count"),
                total("quantity").alias("net_quantity"),
            )
        )

    def _add_new(self, incoming: DataFrame, existing: DataFrame) -> None:
        month = F.coalesce(format_month(F.col("day")), F.lit(UNKNOWN_MONTH))
        new_rows = (
            incoming.join(existing, MOVEMENT_ID_COL, "anti")
            .withColumn("month", month)
            .drop("day")
        )
        # Rebalance to write a few well-sized files per month and split large months across tasks.
        rebalanced = new_rows.hint("rebalance", "month")
        rebalanced.write.mode("append").partitionBy("month").parquet(self.folder)


def _parse_movements(movements: DataFrame) -> DataFrame:
    return STOCK_MOVEMENTS.read(
        movements.withColumn("day", forms.timestamp_date(OCCURRED_WHEN_COL))
    )
