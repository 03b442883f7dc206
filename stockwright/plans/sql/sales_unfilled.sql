SELECT order_id, order_line_id, stock_item_id,
       -${whole:quantity} AS quantity,
       ${dmy:expected_delivery_date} AS inventory_impact_date
FROM sales_order_lines JOIN sales_orders USING (order_id)
WHERE picking_completed_when = 'NULL' AND inventory_impact_date > ${today}
