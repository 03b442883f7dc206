"""Parse the raw lines of export files into records.

A lines DataFrame has the columns `file_path`, `line_no` and `line_text`; `ExportFolder.lines`
builds one from files. Parsing lines preserves what validation needs but Spark's CSV reader drops:
each record's source location, raw text and actual field count. Headers may differ between files.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.evaluation import evaluate_once
from stockwright.operators.joins import broadcast_if_small, top_n_per_key
from stockwright.session import default_settings, make_work_folder_path
from stockwright.sources import storage
from stockwright.sources.layout import CSV_SUFFIX, Table, header_of

DELIMITER = ";"
QUOTE = '"'
BYTE_ORDER_MARK = "\ufeff"

# Sort key that orders records from oldest to newest.
EXPORT_ORDER = ("file_path", "line_no")

# Matches one field and its delimiter, capturing the field without its outer quotes. The possessive
# quantifiers keep the regex engine from recursing on long fields.
_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+|[^;]*+)"?;'


def file_name() -> Column:
    """Return the part of `file_path` after the last slash."""
    return F.substring_index("file_path", "/", -1)


def table_name() -> Column:
    """Derive the target table name from `file_path`."""
    stem = F.left(file_name(), F.length(file_name()) - len(CSV_SUFFIX))
    return F.lower(F.translate(stem, ".", "_")).alias("table_name")


def split_line(line: Column) -> Column:
    """Split a line into fields, stripping outer quotes. Most have none and use a plain split."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(DELIMITER)), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains(QUOTE), regex_fields).otherwise(
        F.split(line, DELIMITER)
    )


def parse_header(line: str) -> tuple[str, ...]:
    """Parse a header line into column names."""
    return tuple(next(csv.reader([line], delimiter=DELIMITER, quotechar=QUOTE)))


def decode_field_sql(field_expr: str) -> str:
    """Return the SQL equivalent of `decode_field`, which is faster to build for many columns."""
    return f"nullif(replace({field_expr}, '{QUOTE * 2}', '{QUOTE}'), '')"


def decode_field(raw_field: Column) -> Column:
    """Unescape doubled quotes in a field and convert an empty string to null."""
    return F.nullif(F.replace(raw_field, F.lit(QUOTE * 2), F.lit(QUOTE)), F.lit(""))


def field(header_name: str) -> Column:
    """Return the decoded field for a header name, or null if the file or the record lacks it."""
    position = F.array_position("header", header_name).cast("int")
    return decode_field(F.get("fields", position - 1))


def _filter_csv_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").endswith(CSV_SUFFIX))


def headers(lines: DataFrame) -> DataFrame:
    """Return one row per `.csv` file with its `table_name` and parsed `header`."""
    names = split_line(F.ltrim("line_text", F.lit(BYTE_ORDER_MARK))).alias("header")
    return (
        _filter_csv_lines(lines)
        .where("line_no = 1")
        .select("file_path", table_name(), names)
    )


def is_non_blank() -> Column:
    """Check whether a line contains any character other than a space."""
    return F.trim("line_text") != ""


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of `.csv` files, excluding headers and blank lines."""
    return _filter_csv_lines(lines).where((F.col("line_no") > 1) & is_non_blank())


def parse_records(lines: DataFrame, files_df: DataFrame | None = None) -> DataFrame:
    """Parse record lines into `fields` and join them to `files_df` (default: `headers(lines)`)."""
    return with_fields(
        filter_record_lines(lines), headers(lines) if files_df is None else files_df
    )


def with_fields(lines: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join any lines to `files_df` on `file_path` and add the parsed `fields` column."""
    joined_df = lines.join(broadcast_if_small(files_df), "file_path")
    return joined_df.withColumn("fields", evaluate_once(split_line(F.col("line_text"))))


def has_expected_field_count() -> Column:
    """Check whether a record has as many fields as its header."""
    return F.size("fields") == F.size("header")


def has_valid_key() -> Column:
    """Check whether a record's first field is a valid ID."""
    return forms.identifier.fits("fields[0]")


def filter_table_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines of the table's export files, regardless of folder."""
    path = F.col("file_path")
    return lines.where((path == table.file_name) | path.endswith(f"/{table.file_name}"))


@contextmanager
def lines_by_table(
    lines: DataFrame, tables: Sequence[Table]
) -> Iterator[dict[Table, DataFrame]]:
    """Yield the `filter_table_lines` result for each table, scanning the export only once.

    Scans cannot prune on a path suffix, so the lines are first staged in one partition per table,
    plus one for the headers. The staged data is deleted when the context exits, so checkpoint any
    result that must outlive it.
    """
    spark = lines.sparkSession
    header_partition = "headers"
    is_header = F.col("line_no").eqNullSafe(1)
    partition_col = F.when(is_header, header_partition).otherwise(file_name())
    selected_df = lines.where(
        file_name().isin([t.file_name for t in tables])
    ).withColumn("part", partition_col)
    # Allow more concurrent writers than output partitions so tasks skip sorting by partition.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 2)}
    with default_settings(spark, writer_conf):
        staging_folder = storage.write_managed_folder(
            selected_df, make_work_folder_path(spark, "export"), "lines", "part"
        )

    try:
        staged_df = spark.read.schema(selected_df.schema).parquet(
            storage.literal(staging_folder)
        )
        headers_df = staged_df.where(is_header & (F.col("part") == header_partition))

        def read_staged_lines(table: Table) -> DataFrame:
            body_df = staged_df.where(~is_header & (F.col("part") == table.file_name))
            return filter_table_lines(headers_df.union(body_df).drop("part"), table)

        # Read one file per task, so tasks get no more of a table's lines than in the export scan.
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        with default_settings(
            spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        ):
            yield {table: read_staged_lines(table) for table in tables}
    finally:
        storage.delete_managed_folder(spark, staging_folder)


def to_table_rows(records_df: DataFrame, table: Table) -> DataFrame:
    """Project records to the table's columns (bigint IDs, strings otherwise) and source location."""
    string_cols = [field(header_of(column)).alias(column) for column in table.columns]
    id_cols = {c: fmt(c) for c, fmt in table.columns.items() if fmt is forms.identifier}
    return records_df.select(*string_cols, *EXPORT_ORDER).withColumns(id_cols)


def split_valid_and_rejected(
    lines: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the table's valid records as table rows and its rejected records as raw lines.

    A record is valid if it has the expected field count and a parseable ID.
    """
    records_df = parse_records(filter_table_lines(lines, table))
    is_valid = has_expected_field_count() & has_valid_key()
    return to_table_rows(records_df.where(is_valid), table), records_df.where(
        ~is_valid
    ).select(*lines.columns)


def get_valid_records(lines: DataFrame, table: Table) -> DataFrame:
    """Return the table's valid records as table rows, with their source location."""
    return split_valid_and_rejected(lines, table)[0]


def get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest record for each ID, by export order."""
    return top_n_per_key(df, [table.key], [F.desc(c) for c in EXPORT_ORDER], 1).drop(
        "position"
    )


def get_earliest_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the earliest record for each ID, by export order."""
    return top_n_per_key(df, [table.key], EXPORT_ORDER, 1).drop("position")


def build_current_snapshot(lines: DataFrame, table: Table) -> DataFrame:
    """Build a table snapshot from the export alone, keeping the latest valid record per ID."""
    return get_latest_records(get_valid_records(lines, table), table).select(
        *table.columns
    )
