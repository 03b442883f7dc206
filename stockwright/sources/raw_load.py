"""Load an export folder into raw, all-string tables named after the source files."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.quantities import total
from stockwright.operators.joins import union_all
from stockwright.session import run_concurrently, create_small_dataframe
from stockwright.sources.catalog import Schema
from stockwright.sources.folder import ExportFile, ExportFolder
from stockwright.sources.layout import table_name_of

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedTable:
    """Load metadata for a table: its source files, superseded file count and header names."""

    name: str
    files: Sequence[str]
    replaced_files: int
    headers: Sequence[str]


def group_files_by_table(files: Iterable[ExportFile]) -> dict[str, list[ExportFile]]:
    """Group files by target table, ordered by total file size, largest first."""
    grouped = defaultdict(list)
    for file in files:
        grouped[table_name_of(file.path)].append(file)
    return dict(
        sorted(grouped.items(), key=lambda item: -sum(file.size for file in item[1]))
    )


def resolve_column_names(headers: Iterable[Sequence[str]]) -> dict[str, str]:
    """Map each header name to a column name, in order of first appearance.

    Spark column names are case-insensitive, so a name that differs from an earlier one only in
    case gets a numeric suffix.
    """
    seen: Counter[str] = Counter()
    names = {}
    for name in dict.fromkeys(chain.from_iterable(headers)):
        seen[name.lower()] += 1
        names[name] = (
            name if seen[name.lower()] == 1 else f"{name}_{seen[name.lower()]}"
        )
    return names


def load_folder(
    folder: ExportFolder, schema: Schema, snapshots: bool = False, comment: str = ""
) -> list[LoadedTable]:
    """Load one table per file name concurrently, overwriting existing contents.

    Files with the same name are unioned by header name. If `snapshots` is set, each file is a full
    snapshot of its table and only the last one is read, comparing paths component by component.
    """
    all_paths = selected_paths = folder.listing()
    if snapshots:
        selected_paths = dict(
            {table_name_of(file[0]): file for file in all_paths.items()}.values()
        )
    files = folder.describe(selected_paths)
    table_files = group_files_by_table(files)
    file_counts = Counter(map(table_name_of, all_paths))
    log.info(
        "found %d files for %d tables in %s",
        len(all_paths),
        len(table_files),
        folder.root,
    )

    def load_table(name: str) -> LoadedTable:
        source_paths = [file.path for file in table_files[name]]
        if replaced_count := file_counts[name] - len(source_paths):
            log.info(
                "%s replaces %d other files of table %s",
                *source_paths,
                replaced_count,
                name,
            )
        columns = resolve_column_names(file.header for file in table_files[name])
        schema.replace_table(
            name, folder.read(table_files[name], columns).drop("file_path"), comment
        )
        return LoadedTable(name, source_paths, replaced_count, list(columns))

    return run_concurrently(folder.spark, load_table, table_files)


def profile_columns(schema: Schema, tables: Sequence[LoadedTable]) -> DataFrame:
    """Return row, non-null, distinct and character counts for each column of the loaded tables."""
    column_keys = [(table.name, header) for table in tables for header in table.headers]
    column_index = {key: i for i, key in enumerate(column_keys)}

    def build_unpivot_sql(table: LoadedTable) -> str:
        offset = column_index[table.name, table.headers[0]]
        full_name = schema.qualified(table.name)
        return f"SELECT pos + {offset}, col FROM (SELECT posexplode(array(*)) FROM {full_name})"

    # A single SQL statement is analysed once, whereas chained unions are reanalysed for each table.
    empty_sql = "SELECT 0 AS number, '' AS value WHERE false"
    frequency = F.col("count")
    stats_df = (
        schema.spark.sql(
            " UNION ALL ".join([empty_sql, *map(build_unpivot_sql, tables)])
        )
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("row_count"),
            total(F.when(F.isnotnull("value"), frequency)).alias("filled_count"),
            F.count("value").alias("distinct_count"),
            total(F.length("value") * frequency).alias("total_chars"),
        )
    )
    columns_df = create_small_dataframe(
        schema.spark,
        [(i, *key) for key, i in column_index.items()],
        "number int, table_name string, column_name string",
    )
    return columns_df.join(stats_df, "number", "left").drop("number").fillna(0)


def describe_snapshots(schema: Schema, tables: Sequence[LoadedTable]) -> DataFrame:
    """Return each loaded table's source file, superseded file count, column names and row count."""
    metadata_df = create_small_dataframe(
        schema.spark,
        [(t.name, t.files[-1], t.replaced_files, ",".join(t.headers)) for t in tables],
        "table_name string, file_path string, replaced_files bigint, column_names string",
    )
    return metadata_df.join(
        count_table_rows(schema, [table.name for table in tables]), "table_name"
    )


def count_table_rows(schema: Schema, table_names: Sequence[str]) -> DataFrame:
    """Return `table_name` and `row_count` for each of the given tables, counted in one job."""
    tables_df = create_small_dataframe(
        schema.spark, [(n, None) for n in table_names], "table_name string, row int"
    )
    row_dfs = (
        schema.table(name).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("row")
        )
        for name in table_names
    )
    return (
        union_all([tables_df, *row_dfs])
        .groupBy("table_name")
        .agg(F.count("row").alias("row_count"))
    )
