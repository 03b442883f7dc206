-- All holdings and open lines. Any open line puts its item into the ledger, and so does low stock.
SELECT 'ON-HAND' AS order_type, bigint(NULL) AS order_id, bigint(NULL) AS order_line_id,
       stock_item_id, quantity, ${today} AS inventory_impact_date,
       quantity < ${low_stock} AS needs_attention
FROM (SELECT stock_item_id, ${whole:quantity_on_hand} AS quantity FROM ${stock_holdings})
UNION ALL
SELECT 'PURCHASE', purchase_order_id, purchase_order_line_id,
       stock_item_id, ${purchased}, expected_delivery_date, true
FROM ${object:purchase_unfilled} AS line
WHERE NOT array_contains(array(${excluded_orders}), purchase_order_id)
UNION ALL
SELECT 'SALES', order_id, order_line_id, stock_item_id, quantity, inventory_impact_date, true
FROM ${object:sales_unfilled}
