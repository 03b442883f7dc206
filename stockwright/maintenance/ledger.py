"""A persisted running ledger, refreshed incrementally from each new export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.operators.joins import broadcast_if_small, union_all
from stockwright.operators.ledger import ITEM_TABLES, LEDGER_SCHEMA, running_ledger
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.session import checkpoint, checkpoint_and_count, run_concurrently
from stockwright.sources import layout, records
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL, LEDGER_TABLES, Table
from stockwright.sources.tables import KeyedTable

# Maps each order line table to its header table and the column that indicates if a line is open.
ORDER_LINES = {
    layout.SALES_LINES: (layout.SALES_ORDERS, "picking_completed_when"),
    layout.PURCHASE_LINES: (layout.PURCHASE_ORDERS, "last_receipt_date"),
}


@dataclass(frozen=True)
class _ChangeSet:
    """Exported rows that differ from a stored table, and their ids (broadcast in joins if small)."""

    rows: DataFrame
    ids: DataFrame


class StoredLedger:
    """The running ledger, stored in `folder` alongside copies of its six input tables.

    The copies are sorted by id, with open and closed lines clustered separately. A refresh reads
    only the open lines and the id ranges it needs, skipping the rest of the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark, self.policy = spark, policy
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", LEDGER_SCHEMA, [ITEM_ID_COL]
        )
        self.inputs = {
            t: KeyedTable(
                spark,
                f"{folder}/{t.name}",
                t.schema,
                [t.key],
                sorted_by=_get_sort_keys(t),
            )
            for t in LEDGER_TABLES
        }

    def initialise(self, dataset: Dataset) -> None:
        """Run the initial load of the input tables and the ledger, leaving existing data unchanged.

        The ledger is built from the stored copies, where scans for open lines skip the closed ones.
        """
        source_dfs = {
            target: dataset.table(table.name) for table, target in self.inputs.items()
        }
        run_concurrently(
            self.spark, lambda target: target.initialise(source_dfs[target]), source_dfs
        )
        stored_inputs = Dataset.of(
            **{table.name: stored.read() for table, stored in self.inputs.items()}
        )
        self.ledger.initialise(self._ledger_of(stored_inputs))

    def refresh(self, export_lines: DataFrame) -> int:
        """Apply an export and return the number of items whose ledger was recomputed.

        The ledger is written before the input tables. If the refresh fails in between, the next
        run still detects the remaining changes and produces the same rows.
        """
        with records.lines_by_table(export_lines, LEDGER_TABLES) as table_lines:
            change_sets = run_concurrently(
                self.spark, lambda t: self._change(t, table_lines[t]), table_lines
            )
        changes = {
            t: change
            for t, change in zip(LEDGER_TABLES, change_sets, strict=True)
            if change
        }
        if not changes:
            return 0

        stored_inputs = {table: stored.read() for table, stored in self.inputs.items()}
        affected_items = broadcast_if_small(
            _find_affected_items(stored_inputs, changes)
        )
        self.ledger.replace(
            affected_items, self._ledger_of(self._after(changes, affected_items))
        )
        run_concurrently(
            self.spark, lambda t: self.inputs[t].upsert(changes[t].rows), changes
        )
        return affected_items.count()

    def read(self) -> DataFrame:
        """Read the stored ledger."""
        return self.ledger.read()

    def _change(self, table: Table, export_lines: DataFrame) -> _ChangeSet | None:
        snapshot = records.build_current_snapshot(export_lines, table)
        changed_rows, count = checkpoint_and_count(
            self.inputs[table].differing(snapshot)
        )
        return (
            _ChangeSet(changed_rows, broadcast_if_small(changed_rows.select(table.key)))
            if count
            else None
        )

    def _after(
        self, changes: Mapping[Table, _ChangeSet], item_ids: DataFrame
    ) -> Dataset:
        """Return the input rows needed to recompute the ledger for `item_ids`, with changes applied."""

        def load_by_ids(table: Table, ids: DataFrame) -> dict[str, DataFrame]:
            merged_rows = _merged(
                self.inputs[table].lookup(ids), changes.get(table), table
            )
            return {table.name: merged_rows}

        def load_for_items(table: Table) -> dict[str, DataFrame]:
            if table not in ORDER_LINES:
                return load_by_ids(table, item_ids)
            header_table, completion_col = ORDER_LINES[table]
            lines = _merged(self.inputs[table].read(), changes.get(table), table)
            lines = checkpoint(
                lines.where(forms.is_open(completion_col)).join(
                    item_ids, ITEM_ID_COL, "semi"
                )
            )
            return {table.name: lines} | load_by_ids(
                header_table, lines.select(header_table.key).distinct()
            )

        results = run_concurrently(self.spark, load_for_items, ITEM_TABLES)
        return Dataset.of(
            **{name: df for tables in results for name, df in tables.items()}
        )

    def _ledger_of(self, dataset: Dataset) -> DataFrame:
        return running_ledger(dataset, self.policy).drop("position")


def _get_sort_keys(table: Table) -> list[Column | str]:
    if table not in ORDER_LINES:
        return [table.key]
    # Dates and timestamps sort before an open line's null marker, which enables min/max data skipping.
    return [F.col(ORDER_LINES[table][1]) >= forms.NULL_TEXT, table.key]


def _merged(df: DataFrame, change_set: _ChangeSet | None, table: Table) -> DataFrame:
    if change_set is None:
        return df
    return df.join(change_set.ids, table.key, "anti").unionByName(change_set.rows)


def _find_affected_items(
    stored_inputs: Mapping[Table, DataFrame], changes: Mapping[Table, _ChangeSet]
) -> DataFrame:
    """Return the ids of items with a changed item row, holding, open line or open line's order.

    Lines that are closed both before and after the change do not affect the ledger.
    """
    affected_dfs = [
        changes[t].rows
        for t in (layout.STOCK_ITEMS, layout.STOCK_HOLDINGS)
        if t in changes
    ]
    for line_table, (header_table, completion_col) in ORDER_LINES.items():
        is_open = forms.is_open(completion_col)
        if line_table in changes:
            affected_dfs.append(changes[line_table].rows.where(is_open))
        for table in changes.keys() & {line_table, header_table}:
            affected_dfs.append(
                stored_inputs[line_table]
                .where(is_open)
                .join(changes[table].ids, table.key, "semi")
            )
    return union_all(df.select(ITEM_ID_COL) for df in affected_dfs).dropna().distinct()
