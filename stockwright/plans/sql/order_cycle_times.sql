WITH followed AS (
  SELECT order_date,
         (SELECT if(bool_and(pick_day IS NOT NULL), max(pick_day), NULL)
          FROM (${read_sales_lines}) AS line WHERE line.order_id = o.order_id) AS picked,
         (SELECT min(${dmy:invoice_date})
          FROM sales_invoices AS invoice WHERE invoice.order_id = o.order_id) AS invoiced
  FROM (${read_sales_orders}) AS o
  WHERE order_date IS NOT NULL
)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
       count(picked) AS picked_count, count(invoiced) AS invoiced_count,
       count(picked) FILTER (invoiced IS NULL) AS picked_not_invoiced,
       avg(picked - order_date) AS mean_days_to_pick,
       avg(invoiced - order_date) AS mean_days_to_invoice
FROM followed
GROUP BY ALL
