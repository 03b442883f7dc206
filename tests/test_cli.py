"""End-to-end CLI tests, from input files to reports."""

import pytest

from stockwright import cli
from stockwright.plans.index import discover_plans
from stockwright.session import make_unique_name
from tests.builders import (
    day,
    make_holding,
    make_item,
    make_stock_movement,
    make_open_purchases,
    make_open_sales,
)
from tests.support import assert_same_rows, write_export, write_table, write_tables

EXPORT = {
    "Warehouse.StockItems.csv": [
        "StockItemID;StockItemName",
        "98;Brown eggs",
        "204;Wheat thins",
    ],
    "Warehouse.StockItemHoldings.csv": [
        "StockItemID;QuantityOnHand",
        "98;5",
        "204;2000",
        "x;1",
    ],
}


@pytest.fixture
def export(tmp_path) -> str:
    return write_export(tmp_path / "export", EXPORT)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        output_dir = str(tmp_path / make_unique_name("output"))
        cli.main([*map(str, args), "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


def test_list_prints_all_report_names(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_plans()
    )


def test_report_applies_options_to_prepared_tables(run, export, tmp_path, capsys):
    data_dir = tmp_path / "tables"
    assert run("prepare", export, data_dir).count() == 2
    assert run("report", "find_item", data_dir, "--fragment", "thins").isEmpty()
    matches_df = run(
        "report", "find_item", data_dir, "--fragment", "thins", "--low-stock", 5000
    )
    assert_same_rows(matches_df, [(1, 204, "Wheat thins")])

    cli.main(["report", "stock_ledger", str(data_dir), "--today", "2020-02-29"])
    assert "2020-02-29" in capsys.readouterr().out


def test_report_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "po_listing", "tables", "--item-id", "98"])
    assert "po_listing does not take --item-id" in capsys.readouterr().err


def test_import_publishes_catalog_objects(run, export, schema):
    run("import", export, schema.name)
    assert schema.sql("SELECT * FROM find_item('EGGS')").count() == 1


def test_edit_updates_imported_rows(run, export, schema):
    run("import", export, schema.name)
    edited_df = run(
        "edit", schema.name, "warehouse_stockitems", 98, "--set", "StockItemName=a=b"
    )
    assert_same_rows(edited_df, [("98", "a=b")])
    assert schema.sql("SELECT * FROM find_item('a=b')").count() == 1


def test_watch_upserts_into_existing_holdings(run, export, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        {"stock_holdings": [make_holding(1, 7), make_holding(98, 9)]},
    )
    holdings_df = run(
        "watch", export, "holdings", tmp_path / "watched", "--data-dir", data_dir
    )
    assert_same_rows(holdings_df.select("quantity_on_hand"), [(7,), (5,), (2000,)])


@pytest.mark.parametrize("mode, rows", [("text", 3), ("snapshots", 3), ("typed", 2)])
def test_load(run, export, schema, mode, rows):
    run("load", export, schema.name, "--mode", mode)
    assert schema.table("warehouse_stockitemholdings").count() == rows


def test_resume_and_watch_are_idempotent_across_restarts(run, export, tmp_path):
    for _ in range(2):
        row_counts_df = run("resume", export, tmp_path / "resumable").select(
            "row_count"
        )
        holdings_df = run("watch", export, "holdings", tmp_path / "watched").select(
            "quantity_on_hand"
        )
        assert_same_rows(row_counts_df, [(2,), (3,)])
        assert_same_rows(holdings_df, [(5,), (2000,)])


@pytest.mark.parametrize(
    "job, column, value",
    [
        ("enriched", "stock_item_name", "eggs"),
        ("balances", "balance", -3),
        ("daily-totals", "units_out", 3),
        ("open-demand", "quantity", -20),
        ("shortages", "final_balance", -3),
    ],
)
def test_stream_ingests_inbox_files(run, tmp_path, job, column, value):
    order_tables = {
        **make_open_sales((1, 98, 20, 5)),
        **make_open_purchases((1, 98, 2, 4)),
    }
    for name, rows in {
        **order_tables,
        "stock_movements": [make_stock_movement(1, 98, day(0), -3)] * 2,
    }.items():
        write_table(tmp_path / "inbox" / name / "new.parquet", name, rows)
    static_tables = {
        "stock_items": [make_item(98, "eggs", quantity_per_outer=6)],
        "stock_holdings": [make_holding(98, 5)],
        **{name: order_tables[name] for name in ("sales_orders", "purchase_orders")},
    }
    data_dir = write_tables(tmp_path / "tables [1]", static_tables)
    result_df = run(
        "stream", tmp_path / "inbox", data_dir, job, tmp_path / "job", "--in-units"
    )
    assert_same_rows(result_df.select(column), [(value,)])
