"""Tests for shipment reconciliation and late deliveries using hand-computed examples."""

from stockwright.operators import lateness
from stockwright.operators.sales import find_shipment_mismatches
from tests.builders import (
    day,
    make_holding,
    make_item,
    make_stock_movement,
    make_open_purchases,
    make_open_sales,
)
from tests.support import assert_same_rows, make_dataset


def test_distinguishes_missing_invoice_from_missing_shipment(spark):
    sales_tables = make_open_sales(*((order, 98, 5, 1) for order in range(1, 6)))
    for line, order in zip(
        sales_tables["sales_order_lines"], sales_tables["sales_orders"], strict=True
    ):
        line["picking_completed_when"] = f"{day(0)} 09:00:00"
        order["customer_id"] = 10 * order["order_id"]
    # Stock issues are (invoice, customer, units). Order 4 has no invoice, and invoice 77 is unknown.
    stock_issues = [(1, 10, 5), (3, 30, 2), (None, 40, 5), (77, 50, 5), (None, 60, 1)]
    data = make_dataset(
        spark,
        sales_invoices=[{"invoice_id": n, "order_id": n} for n in (1, 2, 3, 5)],
        stock_movements=[
            make_stock_movement(n, 98, day(0), -units, customer_id)
            | {"invoice_id": invoice_id}
            for n, (invoice_id, customer_id, units) in enumerate(stock_issues)
        ],
        **sales_tables,
    )
    assert_same_rows(
        find_shipment_mismatches(
            data.sales_order_lines,
            data.sales_orders,
            data.sales_invoices,
            data.stock_movements,
        ),
        [
            (2, 20, 98, 5, 0, "not_shipped"),
            (3, 30, 98, 5, 2, "short_shipped"),
            (4, 40, 98, 5, 0, "no_invoice"),
            (5, 50, 98, 5, 0, "no_invoice"),
            (None, 40, 98, 0, 5, "untraced"),
            (None, 50, 98, 0, 5, "untraced"),
            (None, 60, 98, 0, 1, "untraced"),
        ],
    )


def test_late_delivery_delays_all_units_in_pack(spark):
    # The supplier's previous delivery was ten days late. If on time, the pack of 12 would cover the sale.
    purchase_tables = make_open_purchases((1, 98, 1, -30), (2, 98, 1, 2))
    purchase_tables["purchase_order_lines"][0]["last_receipt_date"] = str(day(-20))
    for order in purchase_tables["purchase_orders"]:
        order["supplier_id"] = 7
    data = make_dataset(
        spark,
        stock_items=[make_item(98, quantity_per_outer=12)],
        stock_holdings=[make_holding(98, 1)],
        **make_open_sales((1, 98, 10, 5)),
        **purchase_tables,
    )
    assert_same_rows(lateness.shortages_if_late(data), [(98, day(5), -9, None, None)])
