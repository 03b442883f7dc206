WITH cells (table_name, column_name, value, readable) AS (
  SELECT 'purchase_orders', 'order_date', order_date, ${iso:order_date} IS NOT NULL
  FROM purchase_orders
  UNION ALL
  SELECT 'purchase_orders', 'expected_delivery_date', expected_delivery_date,
         ${iso:expected_delivery_date} IS NOT NULL
  FROM purchase_orders
  UNION ALL
  SELECT 'purchase_order_lines', 'ordered_outers', ordered_outers,
         ${whole:ordered_outers} IS NOT NULL
  FROM purchase_order_lines
  UNION ALL
  SELECT 'purchase_order_lines', 'last_receipt_date', last_receipt_date,
         ${iso:last_receipt_date} IS NOT NULL
  FROM purchase_order_lines
  UNION ALL
  SELECT 'sales_orders', 'expected_delivery_date', expected_delivery_date,
         ${dmy:expected_delivery_date} IS NOT NULL
  FROM sales_orders
  UNION ALL
  SELECT 'sales_order_lines', 'quantity', quantity, ${whole:quantity} IS NOT NULL
  FROM sales_order_lines
  UNION ALL
  SELECT 'sales_order_lines', 'picking_completed_when', picking_completed_when,
         ${time:picking_completed_when} IS NOT NULL
  FROM sales_order_lines
  UNION ALL
  SELECT 'stock_holdings', 'quantity_on_hand', quantity_on_hand,
         ${whole:quantity_on_hand} IS NOT NULL
  FROM stock_holdings
  UNION ALL
  SELECT 'stock_items', 'lead_time_days', lead_time_days, ${whole:lead_time_days} IS NOT NULL
  FROM stock_items
),
counted AS (
  SELECT *, NOT readable AND value <> 'NULL' AS unreadable,
         count(*) OVER (PARTITION BY table_name, column_name, value) AS frequency
  FROM cells
)
SELECT table_name, column_name,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = 'NULL') AS sentinel_count,
       count(*) FILTER (readable) AS readable_count,
       count(*) FILTER (unreadable) AS unreadable_count,
       first(value ORDER BY frequency DESC, value) FILTER (unreadable) AS commonest_unreadable
FROM counted
GROUP BY ALL
