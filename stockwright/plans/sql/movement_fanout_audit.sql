SELECT invoice_id, invoice_rows, versions, coalesce(moved, 0) AS movement_rows,
       movement_rows * (invoice_rows - 1) AS extra_rows
FROM (
  SELECT invoice_id, count(*) AS invoice_rows,
         count(DISTINCT (order_id, customer_id, invoice_date)) AS versions
  FROM sales_invoices GROUP BY ALL
)
LEFT JOIN (SELECT invoice_id, count(*) AS moved FROM stock_movements GROUP BY ALL)
  USING (invoice_id)
WHERE invoice_rows > 1
