WITH revenues AS (
  SELECT stock_item_id, sum(quantity * unit_price) AS revenue
  FROM (${read_sales_lines})
  WHERE stock_item_id IS NOT NULL AND pick_day IS NOT NULL AND quantity > 0 AND unit_price > 0
  GROUP BY ALL
)
SELECT stock_item_id, revenue, row_number() OVER ranked AS position,
       sum(revenue) OVER ranked AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM revenues
WINDOW ranked AS (ORDER BY revenue DESC, stock_item_id)
