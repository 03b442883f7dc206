SELECT customer_id, customer_name,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT stock_item_id) AS item_count,
       CAST(sum(units) AS BIGINT) AS exposed_units,
       sum(units * coalesce(unit_price, 0)) AS exposed_value,
       min(due_date) AS first_due_date
FROM (${supply_demand_pegging})
JOIN (SELECT order_line_id, unit_price FROM (${read_sales_lines})) USING (order_line_id)
JOIN sales_orders USING (order_id)
LEFT JOIN sales_customers USING (customer_id)
WHERE days_late IS NULL OR days_late > 0
GROUP BY ALL
