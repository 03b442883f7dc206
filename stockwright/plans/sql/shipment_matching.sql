WITH invoices AS (SELECT invoice_id, min(order_id) AS order_id FROM sales_invoices GROUP BY ALL),
issues AS (
  SELECT order_id, customer_id, stock_item_id, -${whole:quantity} AS units
  FROM (SELECT DISTINCT * FROM stock_movements) LEFT JOIN invoices USING (invoice_id)
  WHERE customer_id IS NOT NULL AND units > 0
),
untraced AS (FROM issues WHERE order_id IS NULL),
compared AS (
  SELECT order_id, stock_item_id, CAST(sum(picked) AS BIGINT) AS picked_units,
         CAST(sum(shipped) AS BIGINT) AS shipped_units
  FROM (
    SELECT order_id, stock_item_id, quantity AS picked, 0 AS shipped
    FROM (${read_sales_lines}) WHERE pick_day IS NOT NULL AND quantity > 0
    UNION ALL SELECT order_id, stock_item_id, 0, units FROM issues
  )
  WHERE order_id IS NOT NULL
  GROUP BY ALL
)
SELECT order_id, customer_id, stock_item_id, picked_units, shipped_units,
       CASE WHEN picked_units = 0 THEN 'not_picked'
            WHEN shipped_units > picked_units THEN 'over_shipped'
            WHEN NOT EXISTS (FROM invoices WHERE order_id = compared.order_id)
              OR EXISTS (FROM untraced WHERE customer_id = sales_orders.customer_id
                                         AND stock_item_id = compared.stock_item_id)
              THEN 'no_invoice'
            WHEN shipped_units = 0 THEN 'not_shipped'
            ELSE 'short_shipped' END AS status
FROM compared LEFT JOIN sales_orders USING (order_id)
WHERE picked_units <> shipped_units
UNION ALL
SELECT NULL, customer_id, stock_item_id, 0, CAST(sum(units) AS BIGINT), 'untraced'
FROM untraced
GROUP BY customer_id, stock_item_id
