"""Wholesaler table definitions: export file names, columns and the text format of each column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwright.functions.forms import (
    TextFormat,
    dec2,
    dec3,
    dec7,
    dmy_date,
    identifier,
    iso_date,
    timestamp,
    integer,
)
from stockwright.partitioning import deduplicate_by_key

CSV_SUFFIX = ".csv"
TEXT = None
ITEM_ID_COL = "stock_item_id"

# Words that are uppercase in export headers.
ACRONYMS = {"id", "url"}


def header_of(column: str) -> str:
    """Return the export header name for a column, e.g. `stock_item_id` -> `StockItemID`."""
    return "".join(
        word.upper() if word in ACRONYMS else word.title() for word in column.split("_")
    )


def table_name_of(file_path: str) -> str:
    """The table that a file loads into: `a/Sales.Orders.csv` goes to `sales_orders`."""
    return (
        file_path.rpartition("/")[2].removesuffix(CSV_SUFFIX).replace(".", "_").lower()
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, export file name and column formats. The first column is the primary key."""

    name: str
    file_name: str
    columns: Mapping[str, TextFormat | None]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def loaded_name(self) -> str:
        """The name of the raw, all-string table that this table's files are loaded into."""
        return table_name_of(self.file_name)

    @property
    def schema(self) -> str:
        """The input schema for the analyses: IDs as bigint, all other columns as raw strings."""
        return ", ".join(
            f"{column} {'bigint' if fmt is identifier else 'string'}"
            for column, fmt in self.columns.items()
        )

    @property
    def typed_schema(self) -> str:
        """The schema of the DataFrame returned by `read`."""
        return ", ".join(
            f"{column} {fmt.data_type if fmt else 'string'}"
            for column, fmt in self.columns.items()
        )

    def read(self, df: DataFrame) -> DataFrame:
        """Parse this table's string columns into numbers, dates and timestamps."""
        parsers = {
            c: fmt for c, fmt in self.columns.items() if fmt not in (TEXT, identifier)
        }
        return df.withColumns({column: fmt(column) for column, fmt in parsers.items()})

    def read_once(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Parse like `read`, then deduplicate by key. Only columns in use are shuffled.

        Pass `max_rows`, an upper bound on the row count, to avoid counting the rows.
        """
        return deduplicate_by_key(self.read(df), self.key, max_rows)


STOCK_ITEMS = Table(
    "stock_items",
    "Warehouse.StockItems.csv",
    {
        "stock_item_id": identifier,
        "stock_item_name": TEXT,
        "supplier_id": identifier,
        "color_id": identifier,
        "unit_package_id": identifier,
        "outer_package_id": identifier,
        "brand": TEXT,
        "size": TEXT,
        "lead_time_days": integer,
        "quantity_per_outer": integer,
        "is_chiller_stock": integer,
        "barcode": TEXT,
        "tax_rate": dec3,
        "unit_price": dec2,
        "recommended_retail_price": dec2,
        "typical_weight_per_unit": dec3,
    },
)

STOCK_HOLDINGS = Table(
    "stock_holdings",
    "Warehouse.StockItemHoldings.csv",
    {
        "stock_item_id": identifier,
        "quantity_on_hand": integer,
        "bin_location": TEXT,
        "last_stocktake_quantity": integer,
        "last_cost_price": dec2,
        "reorder_level": integer,
        "target_stock_level": integer,
    },
)

STOCK_MOVEMENTS = Table(
    "stock_movements",
    "Warehouse.StockItemTransactions.csv",
    {
        "stock_item_transaction_id": identifier,
        "stock_item_id": identifier,
        "transaction_type_id": identifier,
        "customer_id": identifier,
        "invoice_id": identifier,
        "supplier_id": identifier,
        "purchase_order_id": identifier,
        "transaction_occurred_when": timestamp,
        "quantity": integer,
    },
)

TRANSACTION_TYPES = Table(
    "transaction_types",
    "Application.TransactionTypes.csv",
    {"transaction_type_id": identifier, "transaction_type_name": TEXT},
)

SUPPLIERS = Table(
    "purchasing_suppliers",
    "Purchasing.Suppliers.csv",
    {
        "supplier_id": identifier,
        "supplier_name": TEXT,
        "supplier_category_id": identifier,
        "primary_contact_person_id": identifier,
        "alternate_contact_person_id": identifier,
        "delivery_method_id": identifier,
        "delivery_city_id": identifier,
        "postal_city_id": identifier,
        "supplier_reference": TEXT,
        "payment_days": integer,
        "phone_number": TEXT,
        "website_url": TEXT,
        "delivery_address_line": TEXT,
        "delivery_location_lat": dec7,
        "delivery_location_long": dec7,
    },
)

PURCHASE_ORDERS = Table(
    "purchase_orders",
    "Purchasing.PurchaseOrders.csv",
    {
        "purchase_order_id": identifier,
        "supplier_id": identifier,
        "order_date": iso_date,
        "expected_delivery_date": iso_date,
        "comments": TEXT,
    },
)

PURCHASE_LINES = Table(
    "purchase_order_lines",
    "Purchasing.PurchaseOrderLines.csv",
    {
        "purchase_order_line_id": identifier,
        "purchase_order_id": identifier,
        "stock_item_id": identifier,
        "ordered_outers": integer,
        "received_outers": integer,
        "expected_unit_price_per_outer": dec2,
        "last_receipt_date": iso_date,
    },
)

CUSTOMERS = Table(
    "sales_customers",
    "Sales.Customers.csv",
    {
        "customer_id": identifier,
        "customer_name": TEXT,
        "customer_category_id": identifier,
        "buying_group_id": identifier,
    },
)

SALES_ORDERS = Table(
    "sales_orders",
    "Sales.Orders.csv",
    {
        "order_id": identifier,
        "customer_id": identifier,
        "order_date": dmy_date,
        "expected_delivery_date": dmy_date,
        "comments": TEXT,
    },
)

SALES_LINES = Table(
    "sales_order_lines",
    "Sales.OrderLines.csv",
    {
        "order_line_id": identifier,
        "order_id": identifier,
        "stock_item_id": identifier,
        "quantity": integer,
        "unit_price": dec2,
        "picking_completed_when": timestamp,
    },
)

INVOICES = Table(
    "sales_invoices",
    "Sales.Invoices.csv",
    {
        "invoice_id": identifier,
        "order_id": identifier,
        "customer_id": identifier,
        "invoice_date": dmy_date,
    },
)

COLD_ROOM_READINGS = Table(
    "cold_room_temperatures",
    "Warehouse.ColdRoomTemperatures.csv",
    {
        "cold_room_temperature_id": identifier,
        "cold_room_sensor_number": integer,
        "recorded_when": timestamp,
        "temperature": dec2,
    },
)

GROUP_MEMBERSHIPS = Table(
    "stock_item_stock_groups",
    "Warehouse.StockItemStockGroups.csv",
    {
        "stock_item_stock_group_id": identifier,
        "stock_item_id": identifier,
        "stock_group_id": identifier,
    },
)

STOCK_GROUPS = Table(
    "stock_groups",
    "Warehouse.StockGroups.csv",
    {"stock_group_id": identifier, "stock_group_name": TEXT},
)

CUSTOMER_CATEGORIES = Table(
    "customer_categories",
    "Sales.CustomerCategories.csv",
    {"customer_category_id": identifier, "customer_category_name": TEXT},
)

BUYING_GROUPS = Table(
    "buying_groups",
    "Sales.BuyingGroups.csv",
    {"buying_group_id": identifier, "buying_group_name": TEXT},
)

# Source tables for the stock ledger.
LEDGER_TABLES = (
    SALES_LINES,
    SALES_ORDERS,
    PURCHASE_LINES,
    PURCHASE_ORDERS,
    STOCK_HOLDINGS,
    STOCK_ITEMS,
)
# Source tables for the published views.
CORE_TABLES = (
    *LEDGER_TABLES,
    STOCK_MOVEMENTS,
    TRANSACTION_TYPES,
    SUPPLIERS,
    CUSTOMERS,
    INVOICES,
)
ALL_TABLES = (*CORE_TABLES, COLD_ROOM_READINGS, GROUP_MEMBERSHIPS, STOCK_GROUPS)
