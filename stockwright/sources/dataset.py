"""Storage-independent access to the wholesaler's tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources import storage
from stockwright.sources.layout import CORE_TABLES

EXPORT_LINES = "export_lines"
LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
SCHEMAS = {
    **{table.name: table.schema for table in CORE_TABLES},
    EXPORT_LINES: LINES_SCHEMA,
}


class Dataset:
    """Lazily loaded tables exposed as attributes, such as `dataset.stock_items`."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = load_table

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Dataset:
        """Create a dataset from `<folder>/<table>.parquet` paths, each a file or a folder of files."""

        def load_table(name: str) -> DataFrame:
            path = storage.literal(get_parquet_path(folder, name))
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Dataset:
        """Create a dataset from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    def replacing(self, **tables: DataFrame) -> Dataset:
        """Return a copy of this dataset with the given tables replaced."""
        return Dataset(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no table called {name}")
        return self.table(name)


def get_parquet_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet data under `folder`."""
    return f"{folder}/{table_name}.parquet"
