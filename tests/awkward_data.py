"""Generate small tables covering every edge case allowed in real exports.

All names, values and corrupted text are synthetic. The data is skewed: one item, one order and one
group of duplicates each account for about a third of their table's rows.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from stockwright.functions import forms
from stockwright.functions.forms import TextFormat
from stockwright.policy import TODAY
from stockwright.sources import layout
from stockwright.sources.layout import Table, header_of
from tests.support import make_line_rows

DIRTY_VALUES = (
    None,
    "NULL",
    "NULL ",
    "null",
    "",
    " ",
    "n/a",
    "12 pcs",
    "3,1E+10",
    "+5",
    "1234567890",
    "5\t",
    "٣",
    "1.",
    "0.12345678",
    "31/06/2016",
    "2016-02-30",
    "2016-6-1",
    "1899-12-31",
    "2016-06-05",
    "05/06/2016",
    "2016-05-01 24:00:00",
    "2016-05-01T10:00:00",
    "2016-05-01 10:00:00.12345678",
)
PRODUCTS = (
    "brown eggs",
    "Brown  Eggs",
    "brOwn hen eggs",
    "lantern",
    'The "Crème" Lantren; 100%',
    "rust_y",
    "jalapeño yoghurt",
    "umbrella 🌿",
    "",
    "back\\slash",
)
FOLDERS = ("", "a/", "b 1/x+y/", "b%20/[c]/", "day=1/é/deep/", "Z/")

IDS = {
    "stock_item_id": [
        98,
        204,
        2,
        10,
        2**40,
        999_999_999_999_999_999,
        -7,
        *range(20, 45),
    ],
    "order_id": [7, 2074, 2**35, -1, *range(100, 170)],
    "purchase_order_id": [5, 2074, 2**36, *range(200, 250)],
    "supplier_id": [17, 2, 10, 2**33, *range(30, 42)],
    "customer_id": [41, *range(1, 12)],
    "invoice_id": list(range(1, 60)),
    "transaction_type_id": [1, 2, 3, 4],
}
ROW_COUNTS = {
    layout.STOCK_MOVEMENTS: 1200,
    layout.SALES_LINES: 500,
    layout.PURCHASE_LINES: 350,
}
OPEN_STATUS_COLUMNS = ("picking_completed_when", "last_receipt_date")


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = Random(seed)
    rows_by_table = {
        table.name: _generate_table_rows(rng, table) for table in layout.CORE_TABLES
    }
    return {
        **rows_by_table,
        "export_lines": make_line_rows(generate_export_files(seed)),
    }


def generate_export_files(seed: int) -> dict[str, list[str]]:
    """Generate an export of all tables, keyed by path, with schema drift and malformed records."""
    rng = Random(-seed)
    files = {
        "lists/Application.PaymentMethods.csv": ["PaymentMethodID;PaymentMethodName"],
        "lists/Odd name-1.csv": ["ThingID;Size;OtherID", "1;big;2", "2;;x"],
        "more/odd name-1.csv": ["ThingID;SIZE", "3;small"],
        "a/Sales.Orders.CSV": ["OrderID", "1"],
        "a/Warehouse.StockItems.csv.bak": ["StockItemID", "98"],
        "a/notes.txt": ['an "unclosed quote'],
    }
    for table in layout.ALL_TABLES:
        for folder in rng.sample(FOLDERS, 3):
            files[folder + table.file_name] = _generate_csv_lines(rng, table)
    return files


def _generate_table_rows(rng: Random, table: Table) -> list[dict]:
    if table is layout.INVOICES:
        keys = rng.choices(IDS[table.key], k=70)
    elif table in ROW_COUNTS:
        keys = range(1, ROW_COUNTS[table])
    else:
        known_ids = IDS[table.key]
        keys = known_ids[:2] + [key for key in known_ids[2:] if rng.random() < 0.9]
    rows = [{**_generate_row(rng, table), table.key: key} for key in keys]
    if table in ROW_COUNTS or table is layout.INVOICES:
        rows += rng.sample(rows, 20) + [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_row(rng: Random, table: Table) -> dict:
    return {
        column: _generate_value(rng, column, fmt)
        for column, fmt in table.columns.items()
    }


def _generate_value(
    rng: Random, column: str, fmt: TextFormat | None
) -> int | str | None:
    if fmt is forms.identifier:
        ids = IDS.get(column, range(1, 6))
        return rng.choices([ids[0], rng.choice(ids), None, 777], [30, 60, 5, 3])[0]
    if fmt is None:
        product = rng.choice(PRODUCTS)
        colour = rng.choice(["Red", "Ash"])
        name = f"{product} ({colour}) {rng.randrange(3)} l"
        return rng.choices([name, rng.choice(PRODUCTS), None, "NULL"], [16, 2, 1, 1])[0]
    if column in OPEN_STATUS_COLUMNS and rng.random() < 0.5:
        return "NULL"
    if rng.random() < 0.06:
        return rng.choice(DIRTY_VALUES)
    return rng.choices(["{}", " {}  "], [9, 1])[0].format(
        _generate_well_formed_value(rng, column, fmt)
    )


def _generate_well_formed_value(rng: Random, column: str, fmt: TextFormat) -> str:
    if column == "recorded_when":
        minutes = rng.randrange(90)
        fraction = rng.choice(["", "", ".0000019"])
        return f"2016-05-31 {22 + minutes // 60}:{minutes % 60:02}:00{fraction}"
    if column in ("cold_room_sensor_number", "is_chiller_stock"):
        return str(rng.randrange(3))
    if fmt is forms.integer:
        typical_value = rng.randint(1, 25)
        signed_value = rng.randint(-30, 3)
        return str(
            rng.choices(
                [typical_value, signed_value, 1000, -999_999_999], [60, 35, 5, 0.2]
            )[0]
        )
    if fmt.name.startswith("dec"):
        return f"{rng.randint(-1, 9)}{rng.choice(['', '.5', ',25', '.00'])}"
    day = _generate_date(rng, column)
    if fmt is forms.timestamp:
        return f"{day} {rng.choice(['00:00:00', '23:59:59.9999999', '12:30:00.5'])}"
    return f"{day:%d/%m/%Y}" if fmt is forms.dmy_date else str(day)


def _generate_date(rng: Random, column: str) -> date:
    near_offset = (
        rng.randint(-4, 35)
        if column == "expected_delivery_date"
        else rng.randint(-35, 2)
    )
    boundary_offset = -rng.choice([0, 30, 31, 89, 90, 91, 364, 365, 366, 516, 517])
    offset = rng.choices(
        [near_offset, rng.randint(-600, 0), boundary_offset], [7, 2, 1]
    )[0]
    return TODAY + timedelta(offset)


def _generate_csv_lines(rng: Random, table: Table) -> list[str]:
    non_key_columns = [
        column for column in list(table.columns)[1:] if rng.random() < 0.95
    ]
    if rng.random() < 0.4:
        non_key_columns = rng.sample(
            [*non_key_columns, "remark"], len(non_key_columns) + 1
        )
    columns = [table.key, *non_key_columns]
    lines = [";".join(map(header_of, columns))]
    for _ in range(60 if table in (*ROW_COUNTS, layout.COLD_ROOM_READINGS) else 14):
        row = {**_generate_row(rng, table), "remark": 'says "a;b"'}
        known_ids = IDS.get(table.key, range(1, 2 * ROW_COUNTS.get(table, 4)))
        keys = [rng.choice(known_ids), " 0555 ", "x1", "NULL"]
        row[table.key] = rng.choices(keys, [30, 1, 1, 1])[0]
        fields = [_encode_csv_field(rng, row[column]) for column in columns]
        variants = [fields, fields[:-1], [*fields, "extra"], ["  "], [""]]
        lines.append(";".join(rng.choices(variants, [50, 1, 1, 1, 1])[0]))
    return lines


def _encode_csv_field(rng: Random, value: int | str | None) -> str:
    text = "" if value is None else str(value)
    needs_quotes = '"' in text or ";" in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text
