"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from stockwright.plans import cross_check
from stockwright.session import create_small_dataframe
from stockwright.sources.dataset import SCHEMAS, Dataset, get_parquet_path


def _get_column_types(table_name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table_name].split(", "))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    values = [
        [row.get(column) for column in _get_column_types(table_name)] for row in rows
    ]
    return create_small_dataframe(spark, values, SCHEMAS[table_name])


def make_dataset(spark: SparkSession, **tables: Sequence[Mapping]) -> Dataset:
    """Create a Dataset from the given tables; all other tables are empty."""
    return Dataset(lambda name: make_table_df(spark, name, tables.get(name, ())))


def write_table(path: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        (column, arrow_types[dtype])
        for column, dtype in _get_column_types(table_name).items()
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table as Parquet and return the directory; omitted tables are empty."""
    for name in SCHEMAS:
        write_table(get_parquet_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Return one row per line, with a byte order mark (BOM) on each file's first line."""
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": "\ufeff" * (line_no == 1) + text,
        }
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def export_lines(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    return make_table_df(spark, "export_lines", make_line_rows(files))


def write_export(export_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write export files with a UTF-8 BOM and CRLF line endings, and return the directory."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        (export_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / path).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
        )
    return str(export_dir)


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query a directory of Parquet tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_parquet_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_shared_sql(data_dir: str, name: str) -> list[dict]:
    """Return the rows of a shared SQL fragment that parses raw text values, e.g. stock issues."""
    columns, rows = query_duckdb(
        data_dir, cross_check.render_statements({"rows": f"${{{name}}}"})["rows"]
    )
    return [dict(zip(columns, row, strict=True)) for row in rows]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(to_naive_utc, row)) for row in df.collect()]


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats approximately."""
    sort_indices = [
        index for index, (_, dtype) in enumerate(actual.dtypes) if dtype != "double"
    ]

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
        )

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    expected_rows = (
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    )
    assert sort_rows(collect_tuples(actual)) == [
        with_float_tolerance(row) for row in sort_rows(expected_rows)
    ]


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = query_duckdb(data_dir, sql)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> tuple[DataFrame, str]:
    """Return the DataFrame from `build` and the physical plans for it and all its checkpoints."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record_plan(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
        result_df = build()
    return result_df, "\n".join([*plans, get_executed_plan(result_df)])


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows that Parquet scans output when computing `df`, after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting its rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(owner: object, method: str, call: int) -> Iterator[None]:
    """Patch a method to raise SimulatedCrash from its `call`-th invocation (1-based) onwards."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_or_crash)
        yield


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(directory).rglob("*") if p.is_file()
    }
