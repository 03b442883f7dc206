"""Row builders for hand-calculated test cases. Day offsets are relative to TODAY."""

from __future__ import annotations

from datetime import date, timedelta

from stockwright.policy import TODAY


def day(offset: int) -> date:
    return TODAY + timedelta(offset)


def make_item(item_id: int, name: str | None = None, **fields: object) -> dict:
    values = {column: str(value) for column, value in fields.items()}
    return {"stock_item_id": item_id, "stock_item_name": name, **values}


def make_holding(item_id: int, quantity: object) -> dict:
    return {"stock_item_id": item_id, "quantity_on_hand": str(quantity)}


def make_open_sales(*lines: tuple[int, int, int, int]) -> dict[str, list[dict]]:
    """Build open sales lines and their orders from (order id, item id, units, due day offset)."""
    due_dates = {
        order_id: f"{day(offset):%d/%m/%Y}" for order_id, _, _, offset in lines
    }
    return {
        "sales_orders": [
            {"order_id": o, "expected_delivery_date": d} for o, d in due_dates.items()
        ],
        "sales_order_lines": [
            {
                "order_line_id": line_id,
                "order_id": order_id,
                "stock_item_id": item_id,
                "quantity": str(units),
                "picking_completed_when": "NULL",
            }
            for line_id, (order_id, item_id, units, _) in enumerate(lines, 1)
        ],
    }


def make_open_purchases(*lines: tuple[int, int, int, int]) -> dict[str, list[dict]]:
    """Build open purchase lines and their orders from (order id, item id, packs, due day offset)."""
    due_dates = {order_id: str(day(offset)) for order_id, _, _, offset in lines}
    return {
        "purchase_orders": [
            {"purchase_order_id": o, "expected_delivery_date": d}
            for o, d in due_dates.items()
        ],
        "purchase_order_lines": [
            {
                "purchase_order_line_id": line_id,
                "purchase_order_id": order_id,
                "stock_item_id": item_id,
                "ordered_outers": str(packs),
                "last_receipt_date": "NULL",
            }
            for line_id, (order_id, item_id, packs, _) in enumerate(lines, 1)
        ],
    }


def make_stock_movement(
    movement_id: int,
    item_id: int | None,
    occurred_on: date,
    quantity: object,
    customer_id: int | None = None,
) -> dict:
    return {
        "stock_item_transaction_id": movement_id,
        "stock_item_id": item_id,
        "customer_id": customer_id,
        "transaction_occurred_when": f"{occurred_on} 12:00:00",
        "quantity": str(quantity),
    }
