"""End-to-end import of an export folder into tables, views and functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import templates
from stockwright.functions import forms
from stockwright.operators.edits import apply_edits
from stockwright.operators.joins import filter_by_keys, union_all
from stockwright.policy import DEFAULT_POLICY, Policy
from stockwright.publish import objects
from stockwright.publish.legacy import publish_legacy_names
from stockwright.sources import raw_load
from stockwright.sources.catalog import Schema, get_columns_ddl, quote_identifier
from stockwright.sources.dataset import Dataset
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import CORE_TABLES, Table, header_of

# Marks imported tables so that later imports can distinguish them from unrelated tables.
IMPORTED_TABLE_COMMENT = "Imported from an export."

_NULL_STRING_SQL = "CAST(NULL AS STRING)"


def import_folder(
    spark: SparkSession,
    folder: str | ExportFolder,
    schema_name: str,
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    legacy_schema_name: str | None = None,
) -> DataFrame:
    """Load all `.csv` files under `folder` into a schema and publish the views and functions.

    The import is idempotent and safe to rerun after a partial failure: each step overwrites its
    previous output, and previously imported tables that are missing from this export are dropped.
    `location` sets the storage path of a newly created schema. If `legacy_schema_name` is given,
    that schema exposes the same tables, plus the views and functions under their legacy names.

    Returns a lazy report with the row count of each table, each view and `stock_at_risk()`.
    """
    schema = Schema(spark, schema_name, location)
    export_folder = ExportFolder(spark, folder) if isinstance(folder, str) else folder
    loaded_tables = raw_load.load_folder(
        export_folder, schema, comment=IMPORTED_TABLE_COMMENT
    )
    headers_by_table = {table.name: table.headers for table in loaded_tables}
    sources = {}
    for table in CORE_TABLES:
        headers = headers_by_table.get(table.loaded_name, ())
        sources[table.name] = f"({_build_core_table_sql(schema, table, headers)})"
        sources[objects.get_full_source_key(table)] = (
            f"({_build_core_table_sql(schema, table, headers, True)})"
        )
    objects.publish(schema, sources, policy)
    if legacy_schema_name:
        publish_legacy_names(
            Schema(spark, legacy_schema_name), schema, sources, policy, headers_by_table
        )
    schema.retire(IMPORTED_TABLE_COMMENT, keep=[*headers_by_table, *objects.VIEWS])

    table_counts_df = raw_load.count_table_rows(
        schema, list(headers_by_table)
    ).selectExpr(
        "'table' AS object_kind", "table_name AS object_name", "row_count AS result"
    )
    object_count_dfs = (
        objects.count_rows(schema, name) for name in (*objects.VIEWS, "stock_at_risk")
    )
    return union_all([table_counts_df, *object_count_dfs]).withColumnRenamed(
        "result", "row_count"
    )


def update_table(schema: Schema, table_name: str, edits_df: DataFrame) -> DataFrame:
    """Update rows of an imported table by id (its first column) and return the updated table.

    `edits_df` holds the id column and the columns to set, under their header names. Ids are matched
    as exact strings. Only edited rows are written, and dependent views reflect them immediately.
    From the first edit until the next import, the table is replaced by a view in which rows of
    `<name>__edited` override the matching rows of `<name>__loaded`.
    """
    loaded_table = f"{table_name}__loaded"
    edited_table = f"{table_name}__edited"
    metadata = schema.describe(table_name)
    is_first_edit = "location" in metadata
    if is_first_edit:
        columns_ddl = get_columns_ddl(schema.table(table_name))
        schema.attach_table(
            loaded_table, metadata["location"], columns_ddl, IMPORTED_TABLE_COMMENT
        )

    key = schema.table(loaded_table).columns[0]
    merged_sql = (
        f"SELECT * FROM {schema.qualified(loaded_table)} "
        f"ANTI JOIN {schema.qualified(edited_table)} USING ({quote_identifier(key)}) "
        f"UNION ALL SELECT * FROM {schema.qualified(edited_table)}"
    )
    ids_df = edits_df.select(F.col(key).cast("string"))
    if is_first_edit:
        affected_df = filter_by_keys(schema.table(loaded_table), ids_df)
    else:
        affected_df = filter_by_keys(
            schema.spark.sql(merged_sql),
            ids_df.union(schema.table(edited_table).select(key)),
        )
    schema.replace_table(
        edited_table, apply_edits(affected_df, edits_df, key), IMPORTED_TABLE_COMMENT
    )
    schema.replace_view(table_name, merged_sql, IMPORTED_TABLE_COMMENT)
    return schema.table(table_name)


def build_item_catalogue(schema: Schema) -> DataFrame:
    """Return each imported item with the names of its colour, packages, supplier and stock groups."""

    def build_table_subquery(table_spec: str) -> str:
        """Select a table's first column as a numeric `id`, plus the given columns (null if missing)."""
        name, *requested_columns = table_spec.split()
        existing_columns = schema.table(name).columns if schema.has_table(name) else []
        id_expr = forms.identifier.sql(
            quote_identifier(existing_columns[0])
            if existing_columns
            else _NULL_STRING_SQL
        )
        select_exprs = (
            c if c in existing_columns else f"{_NULL_STRING_SQL} AS {c}"
            for c in requested_columns
        )
        source_clause = (
            f"FROM {schema.qualified(name)}" if existing_columns else "WHERE false"
        )
        return f"(SELECT {id_expr} AS id, {', '.join(select_exprs)} {source_clause})"

    template_values = {
        "loaded": build_table_subquery,
        "id": forms.identifier.sql,
        "object": schema.qualified,
    }
    sql_templates = templates.load_sql_files(__package__)
    return schema.spark.sql(
        templates.render("item_catalogue", sql_templates, template_values)
    )


def load_imported_dataset(schema: Schema) -> Dataset:
    """Return the tables of an imported schema as a `Dataset` for use with the operators.

    The operators expect catalogue, holding and order ids to be unique, as in a full export.
    """
    tables_by_name = {table.name: table for table in CORE_TABLES}

    def load_table(name: str) -> DataFrame:
        table = tables_by_name[name]
        table_exists = schema.has_table(table.loaded_name)
        headers = schema.table(table.loaded_name).columns if table_exists else ()
        return schema.spark.sql(_build_core_table_sql(schema, table, headers))

    return Dataset(load_table)


def _build_core_table_sql(
    schema: Schema,
    table: Table,
    headers: Sequence[str],
    include_extra_columns: bool = False,
) -> str:
    """Build a query that renames a loaded table's columns and parses its ids.

    The query returns no rows if `headers` is empty. `include_extra_columns` also selects columns
    that are not in the layout, under their header names.
    """
    columns_by_header = raw_load.resolve_column_names([headers])
    select_exprs = []
    for column, text_format in table.columns.items():
        raw_expr = columns_by_header.pop(header_of(column), _NULL_STRING_SQL)
        select_exprs.append(
            f"{text_format.sql(raw_expr) if text_format is forms.identifier else raw_expr} AS {column}"
        )

    internal_columns = (*table.columns, "expected_lead_days", "average_lead_days")
    reserved_names = {
        name.lower()
        for column in internal_columns
        for name in (column, header_of(column))
    }
    for name in columns_by_header.values() if include_extra_columns else ():
        alias = f"{name}_added" if name.lower() in reserved_names else name
        select_exprs.append(f"{quote_identifier(name)} AS {quote_identifier(alias)}")

    source_clause = (
        f"FROM {schema.qualified(table.loaded_name)}" if headers else "WHERE false"
    )
    return f"SELECT {', '.join(select_exprs)} {source_clause}"
