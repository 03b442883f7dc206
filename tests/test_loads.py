"""Test loading files from disk. All data, including the malformed records, is synthetic."""

import csv
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockwright.operators import ledger
from stockwright.sources import raw_load, records, storage, typed_load
from stockwright.sources.catalog import Schema, quote_identifier
from stockwright.sources.folder import ExportFolder
from stockwright.sources.layout import STOCK_HOLDINGS, table_name_of
from stockwright.sources.prepare import prepare_tables
from stockwright.sources.resumable_load import ResumableLoad
from stockwright.sources.tables import AppendTable
from tests import awkward_data
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    export_lines,
    get_file_mtimes,
    make_line_rows,
    settings,
    stopping_at,
    collect_tuples,
    write_export,
)

EDGE_CASE_FILES = awkward_data.generate_export_files(seed=2)
EDGE_CASE_CSV_FILES = {
    path: lines for path, lines in EDGE_CASE_FILES.items() if path.endswith(".csv")
}
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}

COLOUR_FILES = {
    "z/Warehouse.Colors.csv": ["ColorID;ColorName", "1;Red", "1;Red"],
    "a/deep/Warehouse.Colors.csv": ["ColorID;Shade", "2;dark"],
    "Sales.BuyingGroups.csv": ["BuyingGroupID;BuyingGroupName", "7;São"],
}


@pytest.fixture
def export(spark, tmp_path):
    return lambda files, name="export": ExportFolder(
        spark, write_export(tmp_path / name, files)
    )


def parse_records_with_python(lines: list[str]) -> list[frozenset]:
    """Parse each CSV record into a set of (column, value) pairs, omitting empty values."""
    header, *rows = csv.reader(
        (line for line in lines if line.strip(" ")), delimiter=";"
    )
    return [
        frozenset((n, v) for n, v in zip(header, row, strict=False) if v)
        for row in rows
    ]


def test_raw_tables_match_source_files(export, schema):
    expected = defaultdict(Counter)
    for path, lines in EDGE_CASE_CSV_FILES.items():
        expected[table_name_of(path)].update(parse_records_with_python(lines))

    actual = {}
    for table in raw_load.load_folder(export(EDGE_CASE_FILES), schema):
        rows = collect_tuples(schema.table(table.name))
        pairs = (zip(table.headers, row, strict=True) for row in rows)
        actual[table.name] = Counter(
            frozenset(p for p in row if p[1] is not None) for row in pairs
        )
    assert actual == expected


def test_line_numbers_are_preserved_across_file_splits(spark, export):
    with settings(spark, SMALL_PARTITION_CONF):
        lines_df = export(EDGE_CASE_FILES).lines()
        text_without_bom = F.ltrim("line_text", F.lit(records.BYTE_ORDER_MARK))
        actual_df = lines_df.withColumn("line_text", text_without_bom)
        expected = [
            (
                row["file_path"],
                row["line_no"],
                row["line_text"].lstrip(records.BYTE_ORDER_MARK),
            )
            for row in make_line_rows(EDGE_CASE_CSV_FILES)
        ]
        assert_same_rows(actual_df, expected)


def test_raw_load_drops_only_header_from_split_file(spark, export, schema):
    rows = [(str(n), f"colour {n}") for n in range(1000)]
    source = export(
        {"Warehouse.Colors.csv": ["ColorID;ColorName", *map(";".join, rows)]}
    )
    with settings(spark, SMALL_PARTITION_CONF):
        raw_load.load_folder(source, schema)
    assert_same_rows(schema.table("warehouse_colors"), rows)


def test_inventory_numbers_files_breadth_first(export):
    ignored_files = {"z/X.CSV": ["A"], "z/Warehouse.Colors.csv.bak": ["A"]}
    assert_same_rows(
        export({**COLOUR_FILES, **ignored_files}).inventory(),
        [
            ("Sales.BuyingGroups.csv", "sales_buyinggroups", 0, 1, 3, 1),
            ("z/Warehouse.Colors.csv", "warehouse_colors", 1, 2, 3, 2),
            ("a/deep/Warehouse.Colors.csv", "warehouse_colors", 2, 2, 3, 3),
        ],
    )


def test_hidden_folders_are_loaded_once_unless_skipped(spark, export, schema):
    folders = ("", "_old/", "a/.b,{c}/", "_old/x/_older/", "_day=1/", "_metadata/")
    source = export(
        {f"{f}Colors.csv": ["ColorID", str(n)] for n, f in enumerate(folders)}
    )
    assert sorted(source.paths()) == sorted(f"{folder}Colors.csv" for folder in folders)
    assert source.lines().count() == 2 * len(folders)
    raw_load.load_folder(source, schema)
    assert_same_rows(schema.table("colors"), [(str(n),) for n in range(len(folders))])

    raw_load.load_folder(ExportFolder(spark, source.root, skip_hidden=True), schema)
    assert_same_rows(schema.table("colors"), [("0",), ("4",), ("5",)])


@pytest.mark.parametrize("arrow_reaches_the_store", [True, False])
def test_all_loaders_handle_hidden_files_and_tab_only_records(
    export, schema, tmp_path, monkeypatch, arrow_reaches_the_store
):
    if not arrow_reaches_the_store:
        monkeypatch.setattr(storage, "_in_arrow", lambda *_: None)
    lines = ["NoteID", "1", "\t", " ", "NoteID"]
    source = export({"a b/_Notes.csv": lines, ".Notes.csv": lines[:2]})
    expected_raw_rows = [("1",), ("\t",), ("NoteID",)]

    raw_load.load_folder(source, schema, snapshots=True)
    assert_same_rows(schema.table("_notes"), expected_raw_rows)
    raw_load.load_folder(source, schema)
    assert_same_rows(schema.table("_notes"), [*expected_raw_rows, ("1",)])

    resumable_load = ResumableLoad(source, str(tmp_path / "tables"))
    resumable_load.run()
    row_counts_df = resumable_load.report().select("file_path", "row_count")
    assert_same_rows(row_counts_df, [("a b/_Notes.csv", 3), (".Notes.csv", 1)])

    typed_load.load_typed(source, schema)
    assert_same_rows(schema.table("_notes"), [(1,), (1,)])
    rejected_df = schema.table(typed_load.REJECTS_TABLE).select("file_path", "line_no")
    assert_same_rows(rejected_df, [("a b/_Notes.csv", 3), ("a b/_Notes.csv", 5)])


def test_listing_avoids_py4j_call_per_file_or_folder(spark, export, monkeypatch):
    source = export({f"{n}/Colors.csv": ["ColorID"] for n in range(3000)})
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda *a, **k: calls.append(a) or send(*a, **k)
    )
    assert len(source.listing()) == 3000
    assert sum(command.startswith("c\n") for command, *_ in calls) < 200


def test_snapshot_load_overwrites_rows_and_columns(export, schema):
    source = export(COLOUR_FILES)
    raw_load.load_folder(source, schema)
    assert schema.table("warehouse_colors").columns == ["ColorID", "ColorName", "Shade"]

    tables = raw_load.load_folder(source, schema, snapshots=True)
    assert collect_tuples(schema.table("warehouse_colors")) == [("2", "dark")]
    assert (
        "warehouse_colors",
        "a/deep/Warehouse.Colors.csv",
        1,
        "ColorID,Shade",
        1,
    ) in collect_tuples(raw_load.describe_snapshots(schema, tables))


def test_failed_write_preserves_existing_table(spark, schema):
    schema.replace_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        schema.replace_table(
            "numbers", spark.range(5).where(F.raise_error("lost").isNull())
        )
    assert schema.table("numbers").count() == 3


def test_replace_table_rejects_managed_table_and_preserves_data(spark, schema):
    spark.range(3).write.saveAsTable(schema.qualified("numbers"))
    with pytest.raises(ValueError, match="not an external table"):
        schema.replace_table("numbers", spark.range(5))
    assert schema.table("numbers").count() == 3


def test_raw_load_compacts_small_files(export, schema):
    source = export(
        {f"{n}/Warehouse.Colors.csv": ["ColorID", str(n)] for n in range(20)}
    )
    raw_load.load_folder(source, schema)
    colors_df = schema.table("warehouse_colors")
    assert (colors_df.count(), len(colors_df.inputFiles())) == (20, 1)


def test_schema_and_table_names_are_escaped_in_sql(spark, tmp_path):
    schema = Schema(spark, "select", str(tmp_path / "it's a [place] 100%"))
    schema.replace_table("a`; DROP x", spark.range(2).toDF("odd `name`"))
    assert (
        schema.table("a`; DROP x").select(quote_identifier("odd `name`")).count() == 2
    )


def test_missing_header_raises_error_with_file_name(export, schema):
    with pytest.raises(ValueError, match="Sales.Orders.csv"):
        raw_load.load_folder(export({"Sales.Orders.csv": ["1;41", "2;41"]}), schema)


def test_typed_load_parses_values_and_quarantines_invalid_records(export, schema):
    orders = [
        "OrderID;OrderDate;CustomerID;Comments",
        '1;05/06/2016; 41 ;"a;""b"""',
        '"2";NULL;;NULL',
        "",
        "3;31/06/2016;x;late",
        "NULL;05/06/2016;41;no key",
        "5;05/06/2016;41",
        '6;05/06/2016;41;"open',
    ]
    readings = [
        "ColdRoomTemperatureID;Temperature;RecordedWhen",
        "9;-3,5;2016-05-31 01:02:03",
    ]
    files = {
        "a/Sales.Orders.csv": orders,
        "Warehouse.ColdRoomTemperatures.csv": readings,
    }
    table_names = typed_load.load_typed(export(files), schema)

    assert_same_rows(
        schema.table("sales_orders"),
        [(1, date(2016, 6, 5), 41, 'a;"b"'), (2, None, None, None)],
    )
    assert collect_tuples(schema.table("warehouse_coldroomtemperatures")) == [
        (9, Decimal("-3.50"), datetime(2016, 5, 31, 1, 2, 3))
    ]
    errors = {
        5: ("value", "OrderDate"),
        6: ("key", "OrderID"),
        7: ("field_count", None),
    }
    assert_same_rows(
        schema.table(typed_load.REJECTS_TABLE),
        [
            ("a/Sales.Orders.csv", line_no, "sales_orders", *error, orders[line_no - 1])
            for line_no, error in {**errors, 8: ("quoting", None)}.items()
        ],
    )
    assert ("sales_orders", 6, 2, 4, 3) in collect_tuples(
        typed_load.describe_load(schema, table_names)
    )


def test_long_quoted_field_is_not_truncated(spark):
    comment = 'say "a;b" ' * 50_000
    line = '1;"' + comment.replace('"', '""') + '"'
    lines_df = export_lines(spark, {"Sales.Orders.csv": ["OrderID;Comments", line]})
    validated_df = typed_load.validate_records(lines_df)
    assert collect_tuples(
        validated_df.select("accepted", records.field("Comments"))
    ) == [(True, comment)]


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_resumable_load_writes_exactly_once_after_crash(export, tmp_path, stop_at):
    source = export(COLOUR_FILES)
    target = str(tmp_path / "tables")
    with stopping_at(AppendTable, "append", stop_at), pytest.raises(SimulatedCrash):
        ResumableLoad(source, target).run(files_per_batch=2)

    resumed_load = ResumableLoad(source, target)
    resumed_load.run()
    assert_same_rows(
        resumed_load.report(),
        [
            ("z/Warehouse.Colors.csv", "warehouse_colors", 2, 4),
            ("a/deep/Warehouse.Colors.csv", "warehouse_colors", 1, 2),
            ("Sales.BuyingGroups.csv", "sales_buyinggroups", 1, 2),
        ],
    )


def test_incremental_run_loads_only_new_files(export, tmp_path):
    load = ResumableLoad(export(COLOUR_FILES), str(tmp_path / "tables"))
    assert load.run() == 3
    mtimes_before = get_file_mtimes(load.folder)
    assert load.run() == 0
    assert get_file_mtimes(load.folder) == mtimes_before

    export({"late/Warehouse.Colors.csv": ["ColorID;ColorName", "3;Ash"]})
    assert load.run() == 1
    assert load.table("warehouse_colors").read().count() == 4


def test_prepare_tables_keeps_latest_valid_record_per_id(export, tmp_path):
    holdings = ["StockItemID;QuantityOnHand", "1;5", "2;7"]
    files = {
        "a/Warehouse.StockItems.csv": [
            "StockItemID;StockItemName",
            "1;eggs",
            "2;lantern",
        ],
        f"a/{STOCK_HOLDINGS.file_name}": holdings,
        f"b/{STOCK_HOLDINGS.file_name}": [holdings[0], "1;6", "x;9", "2;8;surplus"],
    }
    dataset = prepare_tables(export(files), str(tmp_path / "tables"))
    ledger_df = ledger.running_ledger(dataset).select("stock_item_name", ledger.BALANCE)
    assert_same_rows(ledger_df, [("eggs", 6), ("lantern", 7)])
