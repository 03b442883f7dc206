SELECT fragment, stock_item_id, position, stock_item_name, order_type, inventory_impact_date,
       quantity, expected_quantity_on_hand
FROM (SELECT unnest(['brown eggs', 'LANTERN', 'crème', 'rust', 'no such thing']) AS fragment)
JOIN (${two_row_ledger}) ON contains(upper(stock_item_name), upper(fragment))
