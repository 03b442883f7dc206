WITH RECURSIVE short_lines AS MATERIALIZED (
  SELECT DISTINCT order_id, stock_item_id
  FROM (${ledger_rows}) WHERE order_type = 'SALES' AND running < 0
),
links AS MATERIALIZED (
  SELECT DISTINCT a.stock_item_id AS here, b.stock_item_id AS there
  FROM short_lines AS a JOIN short_lines AS b USING (order_id)
),
reached AS (
  SELECT here AS origin, here FROM links GROUP BY here HAVING here = min(there)
  UNION
  SELECT origin, there FROM reached JOIN links USING (here) WHERE there > origin
),
members AS (SELECT here AS stock_item_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT *
FROM members
JOIN (
  SELECT cluster_id, count(DISTINCT stock_item_id) AS cluster_items,
         count(DISTINCT order_id) AS cluster_orders
  FROM members JOIN short_lines USING (stock_item_id)
  GROUP BY ALL
) USING (cluster_id)
