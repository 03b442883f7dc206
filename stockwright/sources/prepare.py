"""Convert a full export into the folder of Parquet tables that the plans read."""

from __future__ import annotations

from stockwright.session import run_concurrently
from stockwright.sources import records
from stockwright.sources.dataset import EXPORT_LINES, Dataset, get_parquet_path
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import CORE_TABLES, Table


def prepare_tables(source: ExportFolder, data_dir: str) -> Dataset:
    """Write the raw export lines and, for each core table, the latest valid record per ID.

    This guarantees the unique IDs that the operators rely on. Values remain strings, as exported.
    Fails if a table already exists in `data_dir`, so nothing is ever overwritten.
    """
    dataset = Dataset.from_parquet(source.spark, data_dir)
    source.lines().write.parquet(get_parquet_path(data_dir, EXPORT_LINES))

    def write_table(table: Table) -> None:
        snapshot_df = records.build_current_snapshot(dataset.export_lines, table)
        snapshot_df.write.parquet(get_parquet_path(data_dir, table.name))

    run_concurrently(source.spark, write_table, CORE_TABLES)
    return dataset
