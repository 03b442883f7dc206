WITH RECURSIVE receipts AS (
  SELECT stock_item_id, receipt_date,
         CAST(sum(received_outers * pack) AS BIGINT) AS received_units,
         CAST(sum(received_outers * price) AS DOUBLE) AS worth
  FROM (${read_purchase_lines}) JOIN (${read_items}) USING (stock_item_id)
  WHERE receipt_date IS NOT NULL AND received_outers > 0 AND price > 0
  GROUP BY ALL
),
days AS MATERIALIZED (
  SELECT r.*, greatest(coalesce(closing_balance, 0), 0) AS stock_before,
         row_number() OVER (PARTITION BY r.stock_item_id ORDER BY receipt_date) AS n
  FROM receipts AS r
  ASOF LEFT JOIN (${stock_balance_history}) AS h
    ON r.stock_item_id = h.stock_item_id AND r.receipt_date > h.day
),
walk AS (
  SELECT stock_item_id, n, worth / received_units AS average_cost FROM days WHERE n = 1
  UNION ALL
  SELECT d.stock_item_id, d.n,
         (stock_before * average_cost + worth) / (stock_before + received_units)
  FROM walk JOIN days AS d ON d.stock_item_id = walk.stock_item_id AND d.n = walk.n + 1
)
SELECT stock_item_id, receipt_date, received_units, stock_before, average_cost
FROM days JOIN walk USING (stock_item_id, n)
