WITH used AS (
  SELECT 'sales_order_lines' AS table_name, column_name, id FROM sales_order_lines
  UNPIVOT INCLUDE NULLS (id FOR column_name IN (order_id, stock_item_id))
  UNION ALL
  SELECT 'purchase_order_lines', column_name, id FROM purchase_order_lines
  UNPIVOT INCLUDE NULLS (id FOR column_name IN (purchase_order_id, stock_item_id))
  UNION ALL SELECT 'purchase_orders', 'supplier_id', supplier_id FROM purchase_orders
  UNION ALL SELECT 'stock_items', 'supplier_id', supplier_id FROM stock_items
  UNION ALL SELECT 'stock_holdings', 'stock_item_id', stock_item_id FROM stock_holdings
  UNION ALL
  SELECT 'stock_movements', column_name, id FROM stock_movements
  UNPIVOT INCLUDE NULLS (id FOR column_name IN (
    stock_item_id, transaction_type_id, customer_id, invoice_id, supplier_id, purchase_order_id
  ))
),
known (key_name, key_value) AS (
  SELECT 'order_id', order_id FROM sales_orders
  UNION SELECT 'purchase_order_id', purchase_order_id FROM purchase_orders
  UNION SELECT 'stock_item_id', stock_item_id FROM stock_items
  UNION SELECT 'supplier_id', supplier_id FROM purchasing_suppliers
  UNION SELECT 'transaction_type_id', transaction_type_id FROM transaction_types
  UNION SELECT 'customer_id', customer_id FROM sales_customers
  UNION SELECT 'invoice_id', invoice_id FROM sales_invoices
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_count,
       count(id) FILTER (key_value IS NULL) AS orphan_count,
       count(DISTINCT id) FILTER (key_value IS NULL) AS orphan_keys,
       min(id) FILTER (key_value IS NULL) AS lowest_orphan
FROM used LEFT JOIN known ON column_name = key_name AND id = key_value
GROUP BY ALL
