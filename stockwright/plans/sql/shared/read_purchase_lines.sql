SELECT purchase_order_line_id, purchase_order_id, stock_item_id,
       ${whole:ordered_outers} AS ordered_outers,
       ${whole:received_outers} AS received_outers,
       ${dec2:expected_unit_price_per_outer} AS price,
       ${iso:last_receipt_date} AS receipt_date,
       last_receipt_date = 'NULL' AS is_open
FROM (SELECT DISTINCT * FROM purchase_order_lines)
