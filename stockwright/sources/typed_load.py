"""Load an export into typed tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.forms import TextFormat
from stockwright.functions.quantities import total
from stockwright.operators.joins import union_all
from stockwright.session import (
    run_concurrently,
    create_small_dataframe,
    make_work_folder_path,
)
from stockwright.sources import records, storage
from stockwright.sources.catalog import Schema, quote_identifier
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import ALL_TABLES, TEXT, Table, header_of, table_name_of
from stockwright.sources.raw_load import resolve_column_names

REJECTS_TABLE = "rejected_records"
REJECTS_SCHEMA = (
    "file_path string, line_no bigint, table_name string, "
    "reason string, column_name string, line_text string"
)

_ANY_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^;]*+)'


def _lookup(values: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(values)), F.lit([*values.values()])), key
    )


def _lookup_form_names() -> Column:
    """Return the format name of each column in `header`, or null for plain text columns."""
    declared_formats = {
        f"{table.loaded_name}.{header_of(column)}": fmt.name
        for table in ALL_TABLES
        for column, fmt in table.columns.items()
        if fmt not in (TEXT, forms.identifier)
    }

    def get_format_name(name: Column, index: Column) -> Column:
        is_id = (index == 0) | name.endswith("ID")
        declared_format = _lookup(
            declared_formats, F.concat_ws(".", "table_name", name)
        )
        return F.when(is_id, forms.identifier.name).otherwise(declared_format)

    return F.transform("header", get_format_name)


def _build_record_pattern() -> Column:
    """Build a regex that matches a record if and only if it is valid for `header`."""

    def allow_quotes(pattern: str) -> str:
        return f'(?:{pattern}|"{pattern}")'

    key_pattern = allow_quotes(f" *{forms.identifier.pattern} *")
    nullable_patterns = {
        name: allow_quotes(f"(?: *{fmt.pattern} *|{forms.NULL_TEXT}|)")
        for name, fmt in forms.TEXT_FORMATS.items()
    }

    def get_field_pattern(format_name: Column, index: Column) -> Column:
        value_pattern = F.coalesce(
            _lookup(nullable_patterns, format_name), F.lit(_ANY_FIELD_PATTERN)
        )
        return F.when(index == 0, key_pattern).otherwise(value_pattern)

    fields_pattern = F.array_join(
        F.transform(_lookup_form_names(), get_field_pattern), records.DELIMITER
    )
    return F.concat(F.lit("^"), fields_pattern, F.lit(r"\z"))


def validate_records(lines: DataFrame) -> DataFrame:
    """Return all records with a boolean `accepted` column.

    A valid record has as many fields as its header, an id in the first field, and no unparseable
    values; missing values are allowed. A single regex match per line checks all of these rules.
    """
    return _with_accepted_flag(
        records.filter_record_lines(lines), records.headers(lines)
    )


def _with_accepted_flag(lines: DataFrame, headers: DataFrame) -> DataFrame:
    file_patterns = headers.withColumn("pattern", _build_record_pattern())
    # Unlike RLIKE, regexp_instr caches the compiled pattern between consecutive rows.
    accepted = F.regexp_instr("line_text", F.col("pattern")) > 0
    return (
        records.with_fields(lines, file_patterns)
        .withColumn("accepted", accepted)
        .drop("pattern")
    )


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source position, raw text and rejection reason.

    The `reason` is the first that applies: `field_count`, `key` for a missing or unparseable id in
    the first field, `value` for any other unparseable field, and `quoting` for an unclosed quote.
    """
    format_cases = " ".join(
        f"WHEN '{n}' THEN {fmt.fits_sql('value')}"
        for n, fmt in forms.TEXT_FORMATS.items()
    )
    is_invalid_sql = (
        f"value NOT IN ('', '{forms.NULL_TEXT}') AND NOT CASE form {format_cases} END"
    )
    first_invalid_position = F.expr(
        f"int(array_position(zip_with(fields, forms, (value, form) -> {is_invalid_sql}), true))"
    )
    error_position = F.when(records.has_valid_key(), first_invalid_position).otherwise(
        1
    )
    bad_field = F.col("bad_field")
    reason = (
        F.when(bad_field.isNull(), "field_count")
        .when(bad_field == 1, "key")
        .when(bad_field > 1, "value")
        .otherwise("quoting")
    )
    return (
        validated_df.where(~F.col("accepted"))
        .withColumn("forms", _lookup_form_names())
        .withColumn(
            "bad_field", F.when(records.has_expected_field_count(), error_position)
        )
        .select(
            *records.EXPORT_ORDER,
            "table_name",
            reason.alias("reason"),
            F.get("header", bad_field - 1).alias("column_name"),
            "line_text",
        )
    )


def cast_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types, converting `NULL` to null in text columns too."""
    text_columns = [column for column, fmt in table.columns.items() if fmt is TEXT]
    return table.read(df).withColumns(
        {column: forms.present(column) for column in text_columns}
    )


def load_typed(source: ExportFolder, schema: Schema) -> list[str]:
    """Write one typed table per file name, plus REJECTS_TABLE, and return the typed table names.

    The export is read once, validated, and staged with one partition per target table, so each
    table's job reads only its own records. This is the only intermediate copy. Line numbers are
    computed from the staged data, and only for rejected lines.
    """
    spark, files = schema.spark, source.describe()
    headers = create_small_dataframe(
        spark,
        [(file.path, table_name_of(file.path), file.header) for file in files],
        "file_path string, table_name string, header array<string>",
    )
    columns_by_table = _group_columns_by_table(headers)
    lines = source.scan(file.path for file in files).select(
        "*", F.monotonically_increasing_id().alias("row"), source.relative_path("uri")
    )
    target = F.array_position(
        F.lit(list(columns_by_table)).cast("array<string>"), F.col("table_name")
    )
    accepted = F.col("accepted")
    routed_df = (
        _with_accepted_flag(lines, headers)
        .withColumn("target", F.when(accepted, target).otherwise(0))
        .withColumn("line_text", F.when(~accepted, F.col("line_text")))
        .drop("file_path")
    )
    staging_path = storage.write_managed_folder(
        routed_df, make_work_folder_path(spark, "load"), "validated", "target"
    )
    staged_df = spark.read.schema(routed_df.schema).parquet(staging_path)

    def write_table(indexed_name: tuple[int, str]) -> None:
        index, name = indexed_name
        partition_df = staged_df.where(F.col("target") == index)
        if name == REJECTS_TABLE:
            output_df = rejects(
                records.filter_record_lines(source.place_lines(partition_df, staged_df))
            )
        else:
            output_df = _parse_fields(partition_df, columns_by_table[name])
        schema.replace_table(name, output_df)

    run_concurrently(spark, write_table, enumerate([REJECTS_TABLE, *columns_by_table]))
    storage.delete_managed_folder(spark, staging_path)
    return list(columns_by_table)


def _group_columns_by_table(
    headers: DataFrame,
) -> dict[str, dict[str, TextFormat | None]]:
    """Map each table to the union of its files' header names and their formats."""
    column_rows = (
        headers.withColumn("forms", _lookup_form_names())
        .select("table_name", F.posexplode(F.arrays_zip("header", "forms")))
        .groupBy("table_name", "col.header", "col.forms")
        .agg(F.min("pos").alias("place"))
        .collect()
    )
    columns_by_table: dict[str, dict[str, TextFormat | None]] = {}
    for row in sorted(
        column_rows, key=lambda row: (row.table_name, row.place, row.header)
    ):
        columns_by_table.setdefault(row.table_name, {})[row.header] = (
            forms.TEXT_FORMATS.get(row.forms)
        )
    if REJECTS_TABLE in columns_by_table:
        raise ValueError(
            f"the table name {REJECTS_TABLE} is kept for the rejected records"
        )
    return columns_by_table


def _parse_fields(
    records_df: DataFrame, column_formats: dict[str, TextFormat | None]
) -> DataFrame:
    names = resolve_column_names([list(column_formats)])
    raw_df = records_df.select(
        *(records.field(header).alias(name) for header, name in names.items())
    )
    parsers = {
        names[header]: fmt or forms.present for header, fmt in column_formats.items()
    }
    return raw_df.select(
        *(parse(quote_identifier(name)).alias(name) for name, parse in parsers.items())
    )


def describe_load(schema: Schema, table_names: Sequence[str]) -> DataFrame:
    """Return each table's total, loaded and rejected record counts and its loaded null count."""

    def count_nulls_per_row(name: str) -> DataFrame:
        df = schema.table(name)
        null_count_sql = " + ".join(
            f"int({quote_identifier(column)} IS NULL)" for column in df.columns
        )
        return df.select(
            F.lit(name).alias("table_name"), F.expr(null_count_sql).alias("nulls")
        )

    tables_df = create_small_dataframe(
        schema.spark, [(n, None) for n in table_names], "table_name string, nulls int"
    )
    rejected_df = schema.table(REJECTS_TABLE).select("table_name", "reason")
    return (
        union_all([tables_df, rejected_df, *map(count_nulls_per_row, table_names)])
        .groupBy("table_name")
        .agg(
            (F.count("nulls") + F.count("reason")).alias("record_count"),
            F.count("nulls").alias("loaded_count"),
            F.count("reason").alias("rejected_count"),
            total("nulls").alias("null_count"),
        )
    )
