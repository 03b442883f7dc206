"""A bulk load that can resume after any interruption and writes every record exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched, count, islice
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import total
from stockwright.operators.joins import union_all
from stockwright.session import run_concurrently, create_small_dataframe
from stockwright.sources import records
from stockwright.sources.catalog import quote_identifier
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import table_name_of
from stockwright.sources.raw_load import resolve_column_names, group_files_by_table
from stockwright.sources.tables import AppendTable

LOG_SCHEMA = "file_path string"


class ResumableLoad:
    """Loads the files of `source` into all-string tables in `folder`, in numbered batches.

    A batch's files are logged as started before its rows are written, and as finished afterwards.
    An interrupted batch is replayed with the same files and batch ID, and tables that have already
    committed it skip the write. Every row retains its source `file_path`.
    """

    def __init__(self, source: ExportFolder, folder: str):
        self.spark = source.spark
        self.source = source
        self.folder = folder
        self.started = AppendTable(self.spark, f"{folder}/started", LOG_SCHEMA)
        self.finished = AppendTable(self.spark, f"{folder}/finished", LOG_SCHEMA)

    def table(self, name: str) -> AppendTable:
        """Return the target table with the given name."""
        return AppendTable(self.spark, f"{self.folder}/table-{quote(name)}")

    def run(self, files_per_batch: int = 10_000, max_batches: int | None = None) -> int:
        """Load pending files, up to `max_batches` batches; return the number of files loaded."""
        started_ids = self.started.batches()
        interrupted_batches = [
            (batch_id, _sort_paths_by_table(self.started.read(batch_id)))
            for batch_id in sorted(started_ids - self.finished.batches())
        ]
        file_sizes = self.source.listing()
        listing_df = create_small_dataframe(self.spark, zip(file_sizes), LOG_SCHEMA)
        new_paths = _sort_paths_by_table(
            listing_df.join(self.started.read(), "file_path", "anti")
        )
        new_batches = zip(count(len(started_ids)), batched(new_paths, files_per_batch))
        batches_to_load = list(
            islice([*interrupted_batches, *new_batches], max_batches)
        )
        for batch_id, paths in batches_to_load:
            self._load_batch(batch_id, {path: file_sizes[path] for path in paths})
        return sum(len(paths) for _, paths in batches_to_load)

    def report(self) -> DataFrame:
        """Count the rows and non-null fields in the target tables for each finished file."""

        def count_non_null_fields(name: str) -> DataFrame:
            df = self.table(name).read()
            flags = (
                f"int({quote_identifier(c)} IS NOT NULL)"
                for c in df.columns
                if c != "file_path"
            )
            return df.selectExpr("file_path", f"{' + '.join(flags)} AS filled")

        files_df = self.finished.read()
        table_names = [
            row.table_name
            for row in files_df.select(records.table_name()).distinct().collect()
        ]
        count_dfs = run_concurrently(self.spark, count_non_null_fields, table_names)
        return (
            union_all(
                [files_df.withColumn("filled", F.lit(None).cast("int")), *count_dfs]
            )
            .groupBy("file_path")
            .agg(
                F.count("filled").alias("row_count"),
                total("filled").alias("filled_count"),
            )
            .select("file_path", records.table_name(), "row_count", "filled_count")
        )

    def _load_batch(self, batch_id: int, file_sizes: Mapping[str, int]) -> None:
        manifest_df = create_small_dataframe(
            self.spark, [(path,) for path in file_sizes], LOG_SCHEMA
        ).coalesce(1)
        self.started.append(manifest_df, batch_id)
        table_files = group_files_by_table(self.source.describe(file_sizes))

        def load_table(name: str) -> None:
            columns = resolve_column_names(file.header for file in table_files[name])
            self.table(name).append(
                self.source.read(table_files[name], columns), batch_id
            )

        run_concurrently(self.spark, load_table, table_files)
        self.finished.append(manifest_df, batch_id)


def _sort_paths_by_table(files_df: DataFrame) -> list[str]:
    """Return the file paths sorted by target table, so that each batch writes to few tables."""
    return sorted(
        (row.file_path for row in files_df.collect()),
        key=lambda p: (table_name_of(p), p),
    )
