WITH once AS (
  SELECT DISTINCT order_type, order_id, order_line_id, stock_item_id, quantity,
         inventory_impact_date AS day
  FROM (${ledger_rows})
),
supply AS (
  SELECT *, sum(quantity) OVER (
    PARTITION BY stock_item_id ORDER BY order_type, day NULLS LAST, order_line_id
  ) AS high
  FROM once WHERE order_type <> 'SALES' AND quantity > 0
),
demand AS (
  SELECT *, sum(-quantity) OVER (PARTITION BY stock_item_id ORDER BY day, order_line_id) AS high
  FROM once WHERE order_type = 'SALES' AND quantity < 0
),
covered AS (
  SELECT d.order_line_id, s.order_type AS source, s.order_line_id AS purchase_order_line_id,
         d.order_id, stock_item_id,
         CAST(least(d.high, s.high) - greatest(d.high + d.quantity, s.high - s.quantity) AS BIGINT)
           AS units,
         d.day AS due_date, s.day AS supply_date,
         CAST(if(s.day <= d.day, 0, s.day - d.day) AS INT) AS days_late
  FROM demand AS d JOIN supply AS s USING (stock_item_id)
  WHERE units > 0
)
SELECT * FROM covered
UNION ALL
SELECT order_line_id, 'UNCOVERED', NULL, order_id, stock_item_id,
       CAST(-quantity - coalesce(got, 0) AS BIGINT), day, NULL, NULL
FROM demand
LEFT JOIN (SELECT order_line_id, sum(units) AS got FROM covered GROUP BY ALL) USING (order_line_id)
WHERE coalesce(got, 0) < -quantity
