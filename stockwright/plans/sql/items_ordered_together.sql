WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY stock_item_id) AS orders
  FROM (SELECT DISTINCT order_id, stock_item_id FROM sales_order_lines)
  WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL
)
SELECT a.stock_item_id AS item_a, b.stock_item_id AS item_b, count(*) AS shared_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members AS a JOIN members AS b USING (order_id)
WHERE a.stock_item_id < b.stock_item_id
GROUP BY item_a, item_b, orders_a, orders_b
HAVING count(*) >= 3
