WITH RECURSIVE days AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY stock_item_id ORDER BY day) AS n FROM (${ledger_days})
),
walk AS (
  SELECT stock_item_id, n, day, net_quantity,
         greatest(-net_quantity, 0) AS lost_units, greatest(net_quantity, 0) AS closing_stock
  FROM days WHERE n = 1
  UNION ALL
  SELECT d.stock_item_id, d.n, d.day, d.net_quantity,
         greatest(-closing_stock - d.net_quantity, 0), greatest(closing_stock + d.net_quantity, 0)
  FROM walk JOIN days AS d ON d.stock_item_id = walk.stock_item_id AND d.n = walk.n + 1
)
SELECT * EXCLUDE (n) FROM walk
