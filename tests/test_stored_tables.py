"""Tests for stored tables and their maintenance jobs."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.maintenance import sales_mart
from stockwright.maintenance.items import ItemCatalogue
from stockwright.maintenance.ledger import StoredLedger
from stockwright.maintenance.movements import MovementStore
from stockwright.operators.ledger import running_ledger
from stockwright.operators.open_orders import get_unpicked_lines
from stockwright.session import get_shared_folder, create_small_dataframe
from stockwright.sources import records
from stockwright.sources.changes import detect_export_changes
from stockwright.sources.layout import (
    ITEM_ID_COL,
    SALES_LINES,
    SALES_ORDERS,
    STOCK_ITEMS,
)
from stockwright.sources.tables import AppendTable, KeyedTable, StreamTable
from tests.builders import (
    day,
    make_holding,
    make_item,
    make_stock_movement,
    make_open_sales,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_read_counter,
    make_dataset,
    export_lines,
    get_file_mtimes,
    make_table_df,
    make_line_rows,
    count_scanned_rows,
    settings,
    stopping_at,
    collect_tuples,
)

SCHEMA = "key bigint, value string"


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, 0)
    assert table.read().isEmpty()

    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])
    assert collect_tuples(table.read(0)) == [(0,)]


def test_small_batches_are_compacted_once_despite_crash_or_replay(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path), "id bigint", merge_every=3)

    def append_batch(batch_id: int) -> None:
        table.append(
            spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=2), batch_id
        )

    for batch_id in (0, 1, 2, 2, 3, 4):
        append_batch(batch_id)
    with stopping_at(StreamTable, "_current", 1), pytest.raises(SimulatedCrash):
        append_batch(5)
    assert_same_rows(table.read(), spark.range(12))

    for batch_id in (6, 7, 8, 9):
        append_batch(batch_id)
    assert_same_rows(table.read(), spark.range(20))
    assert_same_rows(table.read(4), spark.range(8, 10))
    assert len(table.read().inputFiles()) == 4


def test_keyed_table_matches_dict_semantics_across_snapshots(spark, tmp_path):
    rng, keys = Random(8), [None, *range(6)]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)
    expected = {0: "first", None: "first"}
    table.initialise(create_small_dataframe(spark, expected.items(), SCHEMA))

    for batch_id in range(7):
        updates = dict.fromkeys(rng.sample(keys, 3), f"batch {batch_id}")
        updates_df = create_small_dataframe(spark, updates.items(), SCHEMA)
        if batch_id % 2:
            table.upsert(updates_df, batch_id)
        else:
            deleted_keys = {*updates, rng.choice(keys)}
            table.replace(
                create_small_dataframe(
                    spark, [(k,) for k in deleted_keys], "key bigint"
                ),
                updates_df,
                batch_id,
            )
            expected = {
                key: value for key, value in expected.items() if key not in deleted_keys
            }
        expected.update(updates)
        table.upsert(updates_df.withColumn("value", F.lit("replayed")), batch_id)
        assert_same_rows(table.read(), expected.items())


def test_repeated_edits_and_exports_write_nothing(spark, tmp_path):
    catalogue = ItemCatalogue(spark, str(tmp_path))
    catalogue.items.initialise(
        make_table_df(
            spark, "stock_items", [make_item(1, "a", brand=" x "), make_item(2)]
        )
    )
    edits = create_small_dataframe(
        spark, [(1, "b"), (9, "c")], f"{ITEM_ID_COL} bigint, stock_item_name string"
    )
    header = "StockItemID;StockItemName"
    lines = export_lines(
        spark, {"Warehouse.StockItems.csv": [header, "2;d", "3;e", "3;f", "x;g"]}
    )

    assert (catalogue.edit(edits), catalogue.apply_export(lines)) == (1, 2)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (catalogue.edit(edits), catalogue.apply_export(lines)) == (0, 0)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(
        catalogue.items.read().select(ITEM_ID_COL, "stock_item_name", "brand"),
        [(1, "b", " x "), (2, "d", None), (3, "f", None)],
    )
    assert collect_tuples(catalogue.unsound_lines.read().select("line_text")) == [
        ("x;g",)
    ]


def test_month_partitions_without_new_movements_are_not_modified(spark, tmp_path):
    store = MovementStore(spark, str(tmp_path))
    april_row = make_stock_movement(1, 98, day(-40), 5)
    may_row = make_stock_movement(2, 98, day(0), 7)
    store.add_table(
        make_table_df(spark, "stock_movements", [april_row, april_row, may_row])
    )
    april_mtimes = get_file_mtimes(tmp_path / "month=2016-04")

    header = "StockItemTransactionID;TransactionOccurredWhen;Quantity"
    csv_lines = [
        header,
        f"1;{day(-40)} 00:00:00;99",
        f"3;{day(0)} 00:00:00;1",
        "3;NULL;9",
        "4;x;2",
    ]
    for _ in range(2):
        store.add_export(
            export_lines(spark, {"Warehouse.StockItemTransactions.csv": csv_lines})
        )
    assert get_file_mtimes(tmp_path / "month=2016-04") == april_mtimes
    assert_same_rows(
        store.monthly_figures(),
        [("2016-04", 1, 0, 1, 5), ("2016-05", 2, 1, 1, 8), ("unknown", 1, 1, 0, 2)],
    )


@pytest.mark.parametrize(
    "stop_at", [1, 2], ids=["before_the_copies", "among_the_copies"]
)
def test_refresh_recomputes_only_affected_items_and_recovers_from_crash(
    spark, tmp_path, stop_at
):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.initialise(
        make_dataset(
            spark,
            stock_items=[make_item(n) for n in range(1, 6)],
            stock_holdings=[
                make_holding(n, 5000 if n == 1 else 10) for n in range(1, 6)
            ],
            **make_open_sales((1, 1, 4, 1), (2, 3, 2, 1), (3, 4, 1, 1)),
        )
    )
    # Reassign line 1 from item 1 to item 2 and postpone the order for item 3.
    lines = export_lines(
        spark,
        {
            "Sales.OrderLines.csv": [
                "OrderLineID;OrderID;StockItemID;Quantity;PickingCompletedWhen",
                "1;1;2;4;NULL",
            ],
            "Sales.Orders.csv": [
                "OrderID;ExpectedDeliveryDate",
                f"2;{day(9):%d/%m/%Y}",
            ],
        },
    )
    with stopping_at(KeyedTable, "upsert", stop_at), pytest.raises(SimulatedCrash):
        ledger.refresh(lines)
    assert ledger.refresh(lines) in ((3,) if stop_at == 1 else (1, 2))
    assert ledger.refresh(lines) == 0

    on_hand = [(n, day(0), 10) for n in range(2, 6)]
    assert_same_rows(
        ledger.read().select(
            ITEM_ID_COL, "inventory_impact_date", "expected_quantity_on_hand"
        ),
        [*on_hand, (2, day(1), 6), (3, day(9), 8), (4, day(1), 9)],
    )


def test_refresh_skips_unrelated_closed_lines(spark, tmp_path):
    data = make_dataset(
        spark, stock_items=[make_item(1)], **make_open_sales((1, 1, 4, 1), (1, 1, 2, 1))
    )

    def get_scan_counts(num_files: int) -> tuple[int, int]:
        """Count rows scanned by a point lookup and an open-lines query (~1,000 lines per file)."""
        closed_lines = spark.range(10, 1000 * num_files).selectExpr(
            "id", "id", "2", "'1'", "'1.00'", "'2015-01-01 00:00:00'"
        )
        all_lines = data.sales_order_lines.union(closed_lines)
        ledger = StoredLedger(spark, str(tmp_path / str(num_files)))
        shuffle_conf = {"spark.sql.shuffle.partitions": str(num_files)}
        with settings(spark, shuffle_conf | {"spark.sql.adaptive.enabled": "false"}):
            ledger.initialise(data.replacing(sales_order_lines=all_lines))
        lines_table = ledger.inputs[SALES_LINES]
        matched_df = lines_table.lookup(
            create_small_dataframe(spark, [(500,)], "order_line_id bigint")
        )
        assert matched_df.count() == 1
        return count_scanned_rows(matched_df), count_scanned_rows(
            get_unpicked_lines(lines_table.read())
        )

    # At most two files are scanned: one with the requested ID and one with the open lines.
    assert max(*get_scan_counts(num_files=4), *get_scan_counts(num_files=24)) < 2500


def test_initial_ledger_build_does_not_rescan_source_lines(spark, awkward, tmp_path):
    lines, read_counter = with_read_counter(awkward.sales_order_lines)
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.initialise(awkward.replacing(sales_order_lines=lines))
    assert_same_rows(ledger.read(), running_ledger(awkward).drop("position"))
    # Sorting the stored copy takes two scans; the first samples the range partition boundaries.
    assert read_counter.value <= 2 * awkward.sales_order_lines.count()


def test_refresh_scans_export_once_and_cleans_up_temp_files(spark, tmp_path):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.initialise(
        make_dataset(
            spark, stock_items=[make_item(1)], stock_holdings=[make_holding(1, 5)]
        )
    )
    csv_lines = ["StockItemID;QuantityOnHand", "1;6", "1;7"]
    lines, read_counter = with_read_counter(
        export_lines(spark, {"Warehouse.StockItemHoldings.csv": csv_lines})
    )
    mtimes_before = get_file_mtimes(f"{get_shared_folder(spark)}/stockwright")

    assert ledger.refresh(lines) == 1
    assert ledger.refresh(export_lines(spark, {})) == 0
    assert_same_rows(ledger.read().select(ITEM_ID_COL, "quantity"), [(1, 7)])
    assert read_counter.value == len(csv_lines)
    assert get_file_mtimes(f"{get_shared_folder(spark)}/stockwright") == mtimes_before


def test_lines_by_table_preserves_malformed_lines_and_prunes_other_records(spark):
    # The malformed lines and misnamed files are synthetic.
    orders = ["OrderID;Comments", "1;a", "1;a", "", "x;b", "2"]
    misnamed_paths = (
        "Sales.Orders.CSV",
        "OldSales.Orders.csv",
        "Sales.Orders.csv/notes.txt",
    )
    files = dict.fromkeys(
        ("Sales.Orders.csv", "_a=1/[b]/Sales.Orders.csv", *misnamed_paths), orders
    )
    rows = make_line_rows(
        files | {STOCK_ITEMS.file_name: ["StockItemID", *map(str, range(100))]}
    )
    rows_with_nulls = [rows[1] | {column: None} for column in rows[1]]
    lines = make_table_df(spark, "export_lines", [*rows, *rows[:2], *rows_with_nulls])

    with records.lines_by_table(
        lines, [SALES_ORDERS, SALES_LINES, STOCK_ITEMS]
    ) as lines_by_table:
        for table, table_lines in lines_by_table.items():
            assert_same_rows(table_lines, records.filter_table_lines(lines, table))
        assert lines_by_table[SALES_LINES].isEmpty()
        assert count_scanned_rows(lines_by_table[SALES_ORDERS]) < 20
        assert count_scanned_rows(records.headers(lines_by_table[STOCK_ITEMS])) < 5


def test_lines_by_table_preserves_input_parallelism(spark):
    lines = spark.range(2, 202, numPartitions=20).selectExpr(
        f"'{SALES_ORDERS.file_name}' AS file_path",
        "id AS line_no",
        "string(id) AS line_text",
    )
    with (
        settings(spark, {"spark.sql.files.minPartitionNum": "1"}),
        records.lines_by_table(lines, [SALES_ORDERS]) as lines_by_table,
    ):
        partition_sizes = (
            lines_by_table[SALES_ORDERS].groupBy(F.spark_partition_id()).count()
        )
        assert [count for _, count in collect_tuples(partition_sizes)] == [10] * 20
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_mart_loads_or_rejects_every_line_and_rebuild_overwrites(spark, schema):
    tables = make_open_sales((1, 7, 2, 1), (1, 8, 3, 1), (1, 7, "x", 1), (2, 7, 1, 1))
    tables["sales_orders"] = [
        {"order_id": 1, "customer_id": 5, "order_date": "03/02/2016"}
    ]
    priced_lines = [row | {"unit_price": "1,5"} for row in tables["sales_order_lines"]]
    tables["sales_order_lines"] = priced_lines * 2
    for _ in range(2):
        sales_mart.build_mart(
            make_dataset(spark, stock_items=[make_item(7, tax_rate=10)], **tables),
            schema,
        )

    unknown_key = sales_mart.UNKNOWN_KEY
    facts_df = schema.table(sales_mart.FACTS).select("customer_id", ITEM_ID_COL)
    assert_same_rows(facts_df, [(unknown_key, 7), (unknown_key, unknown_key)])
    rejected_df = schema.table(sales_mart.REFUSED).select("order_line_id", "reason")
    assert_same_rows(rejected_df, [(3, "no_quantity"), (4, "unknown_order")])
    expected_revenue = [("2016-02", None, None, 2, 1, Decimal("7.5"), Decimal("0.3"))]
    assert_same_rows(sales_mart.monthly_revenue(schema), expected_revenue)


def test_change_detection_compares_parsed_values_against_all_rows_per_id(spark):
    invoices = [{"invoice_id": 1, "order_id": n, "customer_id": n} for n in (5, 6)]
    files = {
        "Warehouse.StockItems.csv": [
            "StockItemID;StockItemName;UnitPrice;Added",
            *("1;old;9;", "1;;1,50;x", "2;Eggs;3;", "3;new;1;", "x;unsound;1;"),
        ],
        "Sales.Invoices.csv": ["InvoiceID;OrderID;CustomerID", "1;5;6"],
    }
    items = [
        make_item(1, "", unit_price=1.5),
        make_item(2, "eggs", unit_price=3, brand="b"),
    ]
    data = make_dataset(
        spark,
        stock_items=items,
        sales_invoices=invoices,
        export_lines=make_line_rows(files),
    )
    assert_same_rows(
        detect_export_changes(data).drop("file_path"),
        [
            ("stock_items", 2, "changed", "brand,stock_item_name", 4),
            ("stock_items", 3, "new", "", 5),
        ],
    )


def test_change_detection_scans_export_once_despite_malformed_lines(spark):
    # The malformed records are synthetic.
    files = {
        "Sales.Invoices.csv": ["InvoiceID;OrderID", "1;5", "2;6", "", ";7", "3"],
        "a/Sales.Invoices.csv": ["InvoiceID;CustomerID", "1;8"],
        "a/Sales.Orders.csv": ["OrderID"],
    }
    rows = make_line_rows(files)
    rows_with_nulls = [rows[2] | {column: None} for column in rows[2]]
    lines, read_counter = with_read_counter(
        make_table_df(spark, "export_lines", [*rows, *rows, *rows_with_nulls])
    )
    invoices = [{"invoice_id": n, "order_id": 5} for n in (1, 1, None)]

    assert_same_rows(
        detect_export_changes(
            make_dataset(spark, sales_invoices=invoices).replacing(export_lines=lines)
        ),
        [
            (
                "sales_invoices",
                1,
                "changed",
                "customer_id,order_id",
                "a/Sales.Invoices.csv",
                2,
            ),
            ("sales_invoices", 2, "new", "", "Sales.Invoices.csv", 3),
        ],
    )
    assert read_counter.value == 2 * len(rows) + len(rows_with_nulls)
