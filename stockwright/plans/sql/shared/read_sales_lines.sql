SELECT order_line_id, order_id, stock_item_id,
       ${whole:quantity} AS quantity,
       ${dec2:unit_price} AS unit_price,
       CAST(${time:picking_completed_when} AS DATE) AS pick_day,
       picking_completed_when = 'NULL' AS is_open
FROM (SELECT DISTINCT * FROM sales_order_lines)
