SELECT order_id, customer_id, due_date,
       count(DISTINCT order_line_id) AS line_count,
       count(DISTINCT order_line_id) FILTER (supply_date IS NULL) AS unsure_lines,
       if(unsure_lines = 0, max(supply_date), NULL) AS ready_date,
       CASE WHEN ready_date IS NULL THEN 'short'
            WHEN ready_date > due_date THEN 'late'
            ELSE 'on_time' END AS status
FROM (${supply_demand_pegging}) JOIN sales_orders USING (order_id)
GROUP BY order_id, customer_id, due_date
