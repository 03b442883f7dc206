"""Streaming jobs for stock movements. Duplicates are dropped no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions.quantities import sum_units_in, units_out
from stockwright.operators.movements import (
    ENRICHED_COLUMNS,
    MOVEMENT_ID_COL,
    clean_movements,
    get_item_movements,
    with_dimension_names,
)
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL
from stockwright.sources.tables import KeyedTable, StreamTable
from stockwright.streaming.copies import deduplicate_locally
from stockwright.streaming.job import StreamJob


class EnrichedMovements(StreamJob):
    """Deduplicates movements and enriches them with item, type, customer and supplier names."""

    @property
    def table(self) -> StreamTable:
        column_defs = (
            f"{c} {'bigint' if c.endswith('_id') else 'string'}"
            for c in ENRICHED_COLUMNS
        )
        return StreamTable(
            self.spark, f"{self.folder}/movements", ", ".join(column_defs)
        )

    def start(self, movements: DataFrame, dimensions: Dataset) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._adaptive(batch_df) as adaptive_df:
                self.table.append(
                    with_dimension_names(adaptive_df, dimensions), batch_id
                )

        deduplicated_df = deduplicate_locally(
            movements, MOVEMENT_ID_COL
        ).dropDuplicates([MOVEMENT_ID_COL])
        return self._start_stateful(deduplicated_df, self.table, write_batch, "append")

    def read(self) -> DataFrame:
        return self.table.read()


class StockBalances(StreamJob):
    """Maintains each item's balance and latest movement, upserting only changed items per batch."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "stock_item_id bigint, movement_count bigint, balance bigint, "
            "last_moved_at timestamp, last_quantity bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/balances", schema, [ITEM_ID_COL])

    def start(self, movements: DataFrame) -> StreamingQuery:
        latest = F.max(F.struct("occurred_at", MOVEMENT_ID_COL, "quantity"))
        per_item = get_item_movements(
            _prune_and_deduplicate_locally(movements)
        ).groupBy(ITEM_ID_COL)
        balances = per_item.agg(
            F.count("*").alias("movement_count"),
            F.sum("quantity").alias("balance"),
            latest["occurred_at"].alias("last_moved_at"),
            latest["quantity"].alias("last_quantity"),
        )
        return self._start_stateful(balances, self.table, self.table.upsert, "update")

    def read(self) -> DataFrame:
        return self.table.read()


class DailyMovements(StreamJob):
    """Maintains totals per day and transaction type. Late movements update the day they occurred."""

    KEYS = ("day", "transaction_type_id")

    @property
    def table(self) -> KeyedTable:
        schema = (
            "day date, transaction_type_id bigint, "
            "movement_count bigint, units_in bigint, units_out bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/totals", schema, self.KEYS)

    def start(self, movements: DataFrame) -> StreamingQuery:
        per_day = clean_movements(_prune_and_deduplicate_locally(movements)).groupBy(
            *self.KEYS
        )
        totals = per_day.agg(
            F.count("*").alias("movement_count"), sum_units_in(), units_out()
        )
        return self._start_stateful(totals, self.table, self.table.upsert, "update")

    def read(self) -> DataFrame:
        return self.table.read()


def _prune_and_deduplicate_locally(movements: DataFrame) -> DataFrame:
    """Drop the id columns that no aggregate uses and remove most duplicates before the shuffle."""
    return deduplicate_locally(
        movements.drop("invoice_id", "supplier_id", "purchase_order_id"),
        MOVEMENT_ID_COL,
    )
