"""Test the published views and functions against the DataFrame operators."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stockwright import Dataset, Policy
from stockwright.operators import ledger, search
from stockwright.plans.index import discover_plans
from stockwright.publish import importer, objects
from stockwright.session import create_small_dataframe, make_unique_name
from stockwright.sources.catalog import Schema
from stockwright.sources.dataset import SCHEMAS
from tests.builders import day, make_holding, make_item, make_open_sales
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
    settings,
    stopping_at,
    collect_tuples,
    write_export,
    write_table,
    write_tables,
)

POLICY = Policy(today=day(-3), low_stock=12, excluded_orders=(5, 2**36))

EXPORT = {
    "Warehouse.StockItems.csv": [
        "StockItemID;StockItemName;ColorID",
        "98;eggs;1",
        "204;thins;2",
    ],
    "Warehouse.StockItemHoldings.csv": [
        "StockItemID;QuantityOnHand",
        "98;5",
        "204;1000",
    ],
    "Sales.Orders.csv": ["OrderID;ExpectedDeliveryDate", "1;02/06/2016"],
    "Sales.OrderLines.csv": [
        "OrderLineID;OrderID;StockItemID;Quantity;PickingCompletedWhen",
        "1;1;98;7;NULL",
        "2;x;98;7;NULL",
    ],
}


def publish_schema(spark, data_dir: str, location, **options) -> Schema:
    schema = Schema(spark, make_unique_name("published"), str(location))
    objects.publish(schema, objects.attach_parquet(schema, data_dir), **options)
    return schema


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> Schema:
    return publish_schema(spark, awkward_dir, tmp_path_factory.mktemp("published"))


@pytest.fixture
def run_import(spark, tmp_path, schema):
    def run(files):
        return importer.import_folder(
            spark, write_export(tmp_path / "export", files), schema.name
        )

    return run


@pytest.mark.parametrize("view", objects.VIEWS)
def test_view_matches_plan_rows_and_types(spark, published, awkward_dir, view):
    expected_df = discover_plans()[view](spark, awkward_dir)
    assert published.table(view).dtypes == expected_df.dtypes
    assert_same_rows(published.table(view), expected_df)


def test_stock_at_risk_matches_plan_rows_in_order(spark, published, awkward_dir):
    expected_df = discover_plans()["stock_at_risk"](spark, awkward_dir)
    assert collect_tuples(
        published.sql("SELECT * FROM stock_at_risk()")
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("item_id", [98, 2**40, 123])
def test_item_inventory_function_matches_operator(published, awkward, item_id):
    actual_df = published.sql("SELECT * FROM item_inventory(?)", args=[item_id])
    assert collect_tuples(actual_df) == collect_tuples(
        ledger.item_inventory(awkward, item_id)
    )


@pytest.mark.parametrize("fragment", ["", "%", "CRÈME", "\\"])
def test_find_item_function_matches_operator(published, awkward, fragment):
    actual_df = published.sql("SELECT * FROM find_item(?)", args=[fragment])
    assert collect_tuples(actual_df) == collect_tuples(
        search.find_item(awkward, fragment)
    )


@pytest.mark.parametrize(
    "policy", [POLICY, replace(POLICY, excluded_orders=(), in_units=True)]
)
def test_views_apply_policy(spark, awkward, awkward_dir, tmp_path, policy):
    schema = publish_schema(spark, awkward_dir, tmp_path, policy=policy)
    expected_df = ledger.two_row_ledger(awkward, policy).drop("position")
    assert_same_rows(schema.table("stock_ledger"), expected_df)


def test_heavily_duplicated_line_is_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(objects, "COPIES_PER_RUN", 50)
    num_copies = 20_001
    tables = make_open_sales((1, 98, 2, 5))
    tables["sales_order_lines"] *= num_copies
    tables.update(stock_items=[make_item(98)], stock_holdings=[make_holding(98, 7)])
    schema = publish_schema(
        spark, write_tables(tmp_path / "tables", tables), tmp_path / "schema"
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = collect_tuples(
            schema.table("stock_ledger").groupBy(F.spark_partition_id()).count()
        )
    assert max(count for _, count in partition_counts) < num_copies / 4
    at_risk_df = schema.sql(
        "SELECT position, expected_quantity_on_hand FROM stock_at_risk()"
    )
    assert collect_tuples(at_risk_df) == list(
        enumerate([7, 5, *[-4] * (num_copies - 1)], 1)
    )


def test_import_is_idempotent_after_partial_failure(run_import, schema):
    with stopping_at(Schema, "attach_table", 3), pytest.raises(SimulatedCrash):
        run_import(EXPORT)
    report = collect_tuples(run_import(EXPORT))
    assert {("table", "sales_orderlines", 2), ("view", "movement_enriched", 0)} <= set(
        report
    )
    assert {("view", "stock_ledger", 2), ("table_function", "stock_at_risk", 2)} <= set(
        report
    )
    assert_same_rows(run_import(EXPORT), report)

    expected_df = ledger.two_row_ledger(importer.load_imported_dataset(schema)).drop(
        "position"
    )
    assert_same_rows(schema.table("stock_ledger"), expected_df)


def test_functions_reflect_updates_to_imported_table(spark, run_import, schema):
    run_import(EXPORT)
    assert schema.sql("SELECT * FROM find_item('free range')").isEmpty()

    updates_ddl = "StockItemID bigint, StockItemName string, ColorID bigint"
    updates_df = create_small_dataframe(
        spark, [(98, "Free Range Eggs", 18)], updates_ddl
    )
    items_df = importer.update_table(schema, "warehouse_stockitems", updates_df)
    assert_same_rows(items_df, [("98", "Free Range Eggs", "18"), ("204", "thins", "2")])
    matches_df = schema.sql("SELECT * FROM find_item('free range')")
    assert collect_tuples(matches_df) == [(1, 98, "Free Range Eggs")]


def test_import_keeps_rows_with_duplicate_ids(run_import, schema):
    run_import(
        {
            "Warehouse.StockItems.csv": ["StockItemID;StockItemName", "1;old", "1;new"],
            "Warehouse.StockItemHoldings.csv": [
                "StockItemID;QuantityOnHand",
                *(f"1;{quantity}" for quantity in ("NULL", 3, 4, 1000)),
            ],
        }
    )
    actual_df = schema.sql(
        "SELECT position, expected_quantity_on_hand, stock_item_name FROM item_inventory(1)"
    )
    assert_same_rows(
        actual_df, [(1, 3, "old"), (1, 3, "new"), (2, 7, "old"), (2, 7, "new")]
    )


def test_updates_accumulate_write_only_matched_rows_and_reset_on_reimport(
    spark, run_import, schema
):
    run_import(EXPORT)
    table_name = "warehouse_stockitems"
    loaded_files = set(schema.table(table_name).inputFiles())
    for update in ((98, "5"), (98, "5"), (7, "6")):
        updates_df = create_small_dataframe(
            spark, [update], "StockItemID int, ColorID string"
        )
        importer.update_table(schema, table_name, updates_df)
    assert collect_tuples(schema.table(f"{table_name}__edited")) == [
        ("98", "eggs", "5")
    ]
    assert loaded_files < set(schema.table(table_name).inputFiles())

    run_import(EXPORT)
    assert_same_rows(
        schema.table(table_name), [("98", "eggs", "1"), ("204", "thins", "2")]
    )
    assert not schema.has_table(f"{table_name}__edited")


def test_reimport_removes_stale_tables_and_files(spark, schema, tmp_path):
    legacy_schema = Schema(spark, make_unique_name("legacy"))
    schema.replace_table("own_notes", spark.range(1))
    files_without_orders = {
        path: lines for path, lines in EXPORT.items() if path != "Sales.Orders.csv"
    }
    for name, files in (("first", EXPORT), ("second", files_without_orders)):
        export = write_export(tmp_path / name, files)
        importer.import_folder(
            spark, export, schema.name, legacy_schema_name=legacy_schema.name
        )

    assert not schema.has_table("sales_orders") and not legacy_schema.has_table(
        "sales_orders"
    )
    assert schema.table("sales_unfilled").isEmpty()
    assert importer.load_imported_dataset(schema).sales_orders.isEmpty()
    assert schema.table("own_notes").count() == 1
    assert len(list((tmp_path / "schema").iterdir())) == len(files_without_orders) + 1


def test_replace_table_preserves_externally_written_files(spark, schema, tmp_path):
    data_dir = write_tables(tmp_path / "tables", {})
    objects.attach_parquet(schema, data_dir)
    mtimes_before = get_file_mtimes(data_dir)
    schema.replace_table("stock_items", spark.range(1))
    assert get_file_mtimes(data_dir) == mtimes_before


def test_views_reflect_files_added_to_table(spark, tmp_path):
    for name in SCHEMAS:
        write_table(tmp_path / f"{name}.parquet" / "first.parquet", name, [])
    schema = publish_schema(spark, str(tmp_path), tmp_path / "schema")
    assert schema.table("po_lead_days").count() == 0
    new_file = tmp_path / "purchase_orders.parquet" / "later.parquet"
    write_table(new_file, "purchase_orders", [{"purchase_order_id": 1}])
    assert schema.table("po_lead_days").count() == 1


def test_large_single_item_order_is_numbered_across_window_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(objects, "LINE_BITS", 4)
    lines = ((1 + (n % 50 == 0), 98, n % 7 - 2, 5) for n in range(800))
    data_dir = write_tables(
        tmp_path / "tables", make_open_sales(*lines) | {"stock_items": [make_item(98)]}
    )
    actual_df = publish_schema(spark, data_dir, tmp_path).sql(
        "SELECT * FROM item_inventory(98)"
    )
    assert collect_tuples(actual_df) == collect_tuples(
        ledger.item_inventory(Dataset.from_parquet(spark, data_dir), 98)
    )
    assert re.search(
        r"windowspecdefinition\([^)]*piece#\d+, order_line_id#",
        get_executed_plan(actual_df),
    )


def test_ids_with_long_common_prefix_are_numbered_without_single_partition(
    spark, tmp_path
):
    ids = [-5, 1, 10, 10**4, 10**18, *(10**12 + 37 * n for n in range(300))]
    tables = {
        "stock_items": [make_item(n, "eggs") for n in ids],
        "stock_holdings": [make_holding(n, 1) for n in ids],
    }
    schema = publish_schema(
        spark, write_tables(tmp_path / "tables", tables), tmp_path / "schema"
    )
    matches_df = schema.sql("SELECT position, stock_item_id FROM find_item('eggs')")
    assert collect_tuples(matches_df) == list(enumerate(sorted(ids, key=str), 1))
    assert "SinglePartition" not in get_executed_plan(matches_df)


def test_item_catalogue_resolves_names_from_lookup_tables(run_import, schema):
    lookup_files = {
        "Warehouse.Colors.csv": ["ColorID;ColorName", " 1;Brown", "1;Tan"],
        "Warehouse.StockGroups.csv": [
            "StockGroupID;StockGroupName",
            "1;Fresh",
            "2;Dairy",
        ],
        "Warehouse.StockItemStockGroups.csv": [
            "StockItemStockGroupID;StockItemID;StockGroupID",
            *(f"{n};98;{n % 3}" for n in range(5)),
        ],
    }
    run_import(EXPORT | lookup_files)
    assert_same_rows(
        importer.build_item_catalogue(schema).select(
            "stock_item_id", "color_name", "stock_groups"
        ),
        [(98, "Brown", "Dairy|Fresh"), (98, "Tan", "Dairy|Fresh"), (204, None, "")],
    )
