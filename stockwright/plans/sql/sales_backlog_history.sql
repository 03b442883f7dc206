WITH calendar AS (SELECT DATE '2015-01-01' + CAST(range AS INT) AS day FROM range(517)),
waits AS (
  SELECT *, coalesce(pick_day, DATE '9999-01-01') AS ends
  FROM (${read_sales_lines}) JOIN (${read_sales_orders}) USING (order_id)
  WHERE is_open OR pick_day IS NOT NULL
)
SELECT day, count(order_line_id) AS open_lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS open_units,
       count(DISTINCT order_id) AS open_orders,
       count(*) FILTER (expected_date < day) AS overdue_lines
FROM calendar LEFT JOIN waits ON order_date <= day AND day < ends
GROUP BY day
