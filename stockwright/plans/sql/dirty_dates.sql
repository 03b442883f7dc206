WITH dates (table_name, column_name, row_id, text) AS (
  SELECT 'purchase_orders', 'order_date', purchase_order_id, order_date FROM purchase_orders
  UNION
  SELECT 'purchase_orders', 'expected_delivery_date', purchase_order_id, expected_delivery_date
  FROM purchase_orders
  UNION
  SELECT 'purchase_order_lines', 'last_receipt_date', purchase_order_line_id, last_receipt_date
  FROM purchase_order_lines
  UNION
  SELECT 'sales_orders', 'order_date', order_id, order_date FROM sales_orders
  UNION
  SELECT 'sales_orders', 'expected_delivery_date', order_id, expected_delivery_date
  FROM sales_orders
  UNION
  SELECT 'sales_invoices', 'invoice_date', invoice_id, invoice_date FROM sales_invoices
)
SELECT *, coalesce(${iso:text}, ${dmy:text}) AS suggested_date
FROM dates
WHERE text <> 'NULL' AND if(starts_with(table_name, 'sales'), ${dmy:text}, ${iso:text}) IS NULL
