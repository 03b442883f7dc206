"""Test legacy-name SQL queries on a small import with hand-computed expected results."""

import pytest

from stockwright.publish import legacy
from stockwright.publish.importer import import_folder
from stockwright.session import make_unique_name
from stockwright.sources.catalog import Schema
from tests.builders import day
from tests.support import write_export

EXPORT = {
    "Warehouse.StockItems.csv": [
        "StockItemID;StockItemName;SupplierID;LeadTimeDays",
        "98;Brown eggs;2;7",
        "204;Browned egg thins;10;3",
    ],
    "Warehouse.StockItemHoldings.csv": [
        "StockItemID;QuantityOnHand",
        "98;5",
        "204;999",
    ],
    "Warehouse.StockItemTransactions.csv": [
        "StockItemTransactionID;StockItemID",
        "1;98",
    ],
    "Sales.Orders.csv": ["OrderID;ExpectedDeliveryDate", "1;02/06/2016"],
    "Sales.OrderLines.csv": [
        "OrderLineID;OrderID;StockItemID;Quantity;PickingCompletedWhen",
        "11;1;98;7;NULL",
    ],
    "Purchasing.Suppliers.csv": [
        "SupplierID;SupplierName;BuyerID",
        "2;Hens;B7",
        "10;Mill;",
    ],
    "Warehouse.Colors.csv": ["ColorID;ColorName", "1;Red"],
    "Purchasing.PurchaseOrders.csv": [
        "PurchaseOrderID;SupplierID;OrderDate;ExpectedDeliveryDate;Buyer",
        "5;10;2016-05-01;2016-05-04;Kim",
        "6;2;2016-05-30;2016-06-09",
    ],
    "Purchasing.PurchaseOrderLines.csv": [
        "PurchaseOrderLineID;PurchaseOrderID;StockItemID;OrderedOuters;LastReceiptDate",
        "61;6;98;4;NULL",
    ],
}

ITEM_98_LEDGER = [
    ("ON-HAND", None, None, "98", 5, day(0), 5, "Brown eggs", "2", 7),
    ("SALES", "1", "11", "98", -7, day(2), -2, "Brown eggs", "2", 7),
    ("PURCHASE", "6", "61", "98", 4, day(9), -3, "Brown eggs", "2", 7),
]

EXPECTED_QUERY_RESULTS = {
    "SELECT ColorName FROM warehouse_colors": [("Red",)],
    "SELECT max(Buyer) FROM vw_purchasing_purchaseorders": [("Kim",)],
    "SELECT max(BuyerID) FROM vw_purchasing_suppliers": [("B7",)],
    "SELECT DISTINCT typeof(Quantity) FROM stock_at_risk()": [("int",)],
    "SELECT * FROM find_stockitemid('brown eggs')": [("98", "Brown eggs")],
    "SELECT StockItemID FROM find_stockitemid('br_wn%egg')": [("204",), ("98",)],
    "SELECT * FROM get_stock_inventory('98')": ITEM_98_LEDGER,
    "SELECT * FROM get_stock_inventory('eggs')": [],
    "SELECT * FROM stock_at_risk()": ITEM_98_LEDGER,
    "SELECT count(*) FROM find_stockitemid('egg'), LATERAL get_stock_inventory(StockItemID)": [
        (4,)
    ],
    "SELECT day_interval('2016-05-01', '2016-05-04')": [(3,)],
    "SELECT DISTINCT SupplierID FROM purchasing_purchaseorders ORDER BY int(SupplierID)": [
        ("2",),
        ("10",),
    ],
    "SELECT sum(ExpectedLeadDays) FROM vw_purchasing_purchaseorders": [(13,)],
    "SELECT AverageLeadDays FROM vw_purchasing_suppliers WHERE SupplierID = '2'": [
        (10.0,)
    ],
    "SELECT StockItemName FROM vw_warehouse_stockitemtransaction": [("Brown eggs",)],
    "SELECT * FROM vw_purchasing_unfilled": [("6", "61", "98", 4, day(9))],
    "SELECT * FROM vw_sales_unfilled": [("1", "11", "98", -7, day(2))],
    "SELECT Stock_SupplierID, Stock_LeadTimeDays FROM vw_stock_transactions WHERE Quantity = 999": [
        ("10", 3)
    ],
}


@pytest.fixture(scope="module")
def old_names(spark, tmp_path_factory) -> Schema:
    """Return the legacy schema, imported twice because a rerun must replace every object."""
    export = write_export(tmp_path_factory.mktemp("export"), EXPORT)
    schema_name = make_unique_name("stock")
    legacy_name = make_unique_name("legacy")
    for _ in range(2):
        import_folder(spark, export, schema_name, legacy_schema_name=legacy_name)
    return Schema(spark, legacy_name)


def test_legacy_names_require_separate_schema(schema):
    with pytest.raises(ValueError, match="of their own"):
        legacy.publish_legacy_names(schema, schema, {})
