-- The updated tables take the names of the stored ones, and the whole ledger is built from them.
WITH chosen AS MATERIALIZED (${newest_records}),
${exported_ledger_tables},
stock_items AS (
  FROM main.stock_items ANTI JOIN new_items USING (stock_item_id)
  UNION ALL BY NAME FROM new_items
),
stock_holdings AS (
  FROM main.stock_holdings ANTI JOIN new_holdings USING (stock_item_id)
  UNION ALL BY NAME FROM new_holdings
),
sales_orders AS (
  FROM main.sales_orders ANTI JOIN new_sales_orders USING (order_id)
  UNION ALL BY NAME FROM new_sales_orders
),
sales_order_lines AS (
  FROM main.sales_order_lines ANTI JOIN new_sales_lines USING (order_line_id)
  UNION ALL BY NAME FROM new_sales_lines
),
purchase_orders AS (
  FROM main.purchase_orders ANTI JOIN new_purchase_orders USING (purchase_order_id)
  UNION ALL BY NAME FROM new_purchase_orders
),
purchase_order_lines AS (
  FROM main.purchase_order_lines ANTI JOIN new_purchase_lines USING (purchase_order_line_id)
  UNION ALL BY NAME FROM new_purchase_lines
)
SELECT * FROM (${stock_ledger_running})
