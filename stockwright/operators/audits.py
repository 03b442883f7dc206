"""Data quality audits for defects that silently affect the stock views."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.quantities import total
from stockwright.operators.joins import union_all
from stockwright.sources import layout
from stockwright.sources.dataset import Dataset
from stockwright.sources.layout import ITEM_ID_COL, Table

ColumnsByTable = Mapping[Table, Sequence[str]]

# String columns that the stock views parse as numbers, dates and timestamps.
PARSED_COLUMNS: ColumnsByTable = {
    layout.PURCHASE_ORDERS: ("order_date", "expected_delivery_date"),
    layout.PURCHASE_LINES: ("ordered_outers", "last_receipt_date"),
    layout.SALES_ORDERS: ("expected_delivery_date",),
    layout.SALES_LINES: ("quantity", "picking_completed_when"),
    layout.STOCK_HOLDINGS: ("quantity_on_hand",),
    layout.STOCK_ITEMS: ("lead_time_days",),
}

# Foreign keys that the stock views join on, and the tables they reference.
FOREIGN_KEYS: ColumnsByTable = {
    layout.SALES_LINES: ("order_id", ITEM_ID_COL),
    layout.PURCHASE_LINES: ("purchase_order_id", ITEM_ID_COL),
    layout.PURCHASE_ORDERS: ("supplier_id",),
    layout.STOCK_ITEMS: ("supplier_id",),
    layout.STOCK_HOLDINGS: (ITEM_ID_COL,),
    layout.STOCK_MOVEMENTS: (
        ITEM_ID_COL,
        "transaction_type_id",
        "customer_id",
        "invoice_id",
        "supplier_id",
        "purchase_order_id",
    ),
}
REFERENCED_TABLES = (
    layout.SALES_ORDERS,
    layout.PURCHASE_ORDERS,
    layout.STOCK_ITEMS,
    layout.SUPPLIERS,
    layout.TRANSACTION_TYPES,
    layout.CUSTOMERS,
    layout.INVOICES,
)


def dirty_values(data: Dataset, columns: ColumnsByTable = PARSED_COLUMNS) -> DataFrame:
    """Count the null, literal `NULL`, parseable and unparseable values in each column."""

    def classify(table: Table, column: str) -> list[Column]:
        is_parseable = table.columns[column](column).isNotNull()
        return [is_parseable.alias("readable"), F.col(column).alias("text")]

    text, count = F.col("text"), F.col("count")
    value_counts = (
        _unpivot_columns(data, columns, classify)
        .groupBy("check", "readable", F.when(~F.col("readable"), text).alias("text"))
        .count()
    )
    is_unparseable = text != forms.NULL_TEXT
    return _group_by_column(value_counts, columns).agg(
        total(F.when(~F.col("readable") & text.isNull(), count)).alias("null_count"),
        total(F.when(text == forms.NULL_TEXT, count)).alias("sentinel_count"),
        total(F.when(F.col("readable"), count)).alias("readable_count"),
        total(F.when(is_unparseable, count)).alias("unreadable_count"),
        F.min_by(text, F.when(is_unparseable, F.struct(-count, text))).alias(
            "commonest_unreadable"
        ),
    )


def orphan_keys(data: Dataset, columns: ColumnsByTable = FOREIGN_KEYS) -> DataFrame:
    """Count each foreign key's null values and those missing from the referenced table."""
    table_index_by_key = {
        parent_table.key: index for index, parent_table in enumerate(REFERENCED_TABLES)
    }

    def tag_key(table: Table, column: str) -> list[Column]:
        return [
            F.lit(table_index_by_key[column]).alias("owner"),
            F.col(column).alias("id"),
        ]

    key_counts = (
        _unpivot_columns(data, columns, tag_key).groupBy("check", "owner", "id").count()
    )
    parent_keys = union_all(
        data.table(t.name).select(*tag_key(t, t.key)) for t in REFERENCED_TABLES
    )
    key_lookup = parent_keys.distinct().withColumn("known", F.lit(True))
    joined = key_counts.join(key_lookup, ["owner", "id"], "left")
    orphan_id = F.when(F.isnull("known"), F.col("id"))
    count = F.col("count")
    return _group_by_column(joined, columns).agg(
        total(count).alias("row_count"),
        total(F.when(F.isnull("id"), count)).alias("null_count"),
        total(F.when(orphan_id.isNotNull(), count)).alias("orphan_count"),
        F.count(orphan_id).alias("orphan_keys"),
        F.min(orphan_id).alias("lowest_orphan"),
    )


def _enumerate_checks(columns: ColumnsByTable) -> list[tuple[int, Table, str]]:
    pairs = ((table, column) for table, names in columns.items() for column in names)
    return [(check_id, table, column) for check_id, (table, column) in enumerate(pairs)]


def _unpivot_columns(
    data: Dataset,
    columns: ColumnsByTable,
    build_fields: Callable[[Table, str], list[Column]],
) -> DataFrame:
    """Unpivot `columns` to one row per value, tagged with a `check` ID. Reads each table once."""

    def unpivot_table(source_table: Table) -> DataFrame:
        structs = [
            F.struct(F.lit(check_id).alias("check"), *build_fields(table, column))
            for check_id, table, column in _enumerate_checks(columns)
            if table is source_table
        ]
        return data.table(source_table.name).select(F.inline(F.array(*structs)))

    return union_all(map(unpivot_table, columns))


def _group_by_column(counts: DataFrame, columns: ColumnsByTable) -> GroupedData:
    """Group `counts` by table and column name, including groups for empty tables."""
    names = [(table.name, column) for _, table, column in _enumerate_checks(columns)]
    labels = F.array(
        *(
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"))
            for t, c in names
        )
    )
    all_checks = counts.sparkSession.range(len(names), numPartitions=1).toDF("check")
    label = F.get(labels, F.col("check").cast("int"))
    return union_all([counts, all_checks]).groupBy(
        label["table_name"].alias("table_name"),
        label["column_name"].alias("column_name"),
    )


def repeated_invoices(invoices: DataFrame, movements: DataFrame) -> DataFrame:
    """Report duplicate invoice IDs and the join fan-out they cause in the enriched movements."""
    duplicates = (
        invoices.groupBy(*invoices.columns)
        .count()
        .groupBy("invoice_id")
        .agg(F.sum("count").alias("invoice_rows"), F.count("*").alias("versions"))
        .where(F.col("invoice_rows") > 1)
    )
    movement_count = F.zeroifnull("count")
    return duplicates.join(
        movements.groupBy("invoice_id").count(), "invoice_id", "left"
    ).select(
        *duplicates.columns,
        movement_count.alias("movement_rows"),
        (movement_count * (F.col("invoice_rows") - 1)).alias("extra_rows"),
    )


def dirty_dates(data: Dataset) -> DataFrame:
    """Return rows with unparseable dates, suggesting a date where the alternate format parses.

    Purchasing uses yyyy-MM-dd and sales uses dd/MM/yyyy, and the two formats get mixed up.
    """
    alternate_parsers = {forms.iso_date: forms.dmy_date, forms.dmy_date: forms.iso_date}

    def find_unparseable_dates(table: Table, column: str) -> DataFrame:
        parser = table.columns[column]
        return (
            data.table(table.name)
            .where((F.col(column) != forms.NULL_TEXT) & parser(column).isNull())
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(table.key).alias("row_id"),
                F.col(column).alias("text"),
                alternate_parsers[parser](column).alias("suggested_date"),
            )
        )

    return union_all(
        find_unparseable_dates(table, column)
        for table in layout.CORE_TABLES
        for column, parser in table.columns.items()
        if parser in alternate_parsers
    ).distinct()
