CREATE OR REPLACE VIEW ${object:purchase_unfilled}
COMMENT 'Purchase lines not yet received, with their outer packs and expected date.'
AS
SELECT purchase_order_id, purchase_order_line_id, stock_item_id,
       ${whole:ordered_outers} AS quantity,
       ${iso:expected_delivery_date} AS expected_delivery_date
FROM ${purchase_order_lines}
JOIN ${purchase_orders} USING (purchase_order_id)
WHERE last_receipt_date = 'NULL'
