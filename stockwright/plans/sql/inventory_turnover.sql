WITH history AS (SELECT * FROM (${stock_balance_history}) WHERE day <= ${today}),
calendar AS (
  SELECT stock_item_id, ${today} - CAST(unnest(range(365)) AS INT) AS day
  FROM (SELECT DISTINCT stock_item_id FROM history)
),
levels AS (
  SELECT stock_item_id, avg(greatest(coalesce(closing_balance, 0), 0)) AS mean_stock,
         count(*) FILTER (closing_balance > 0) AS days_in_stock
  FROM calendar ASOF LEFT JOIN history USING (stock_item_id, day)
  GROUP BY stock_item_id
),
issued AS (
  SELECT stock_item_id, sum(units) AS units
  FROM (${read_issues})
  WHERE day BETWEEN ${today} - 364 AND ${today}
  GROUP BY stock_item_id
)
SELECT stock_item_id, CAST(coalesce(units, 0) AS BIGINT) AS issued_units, mean_stock, days_in_stock,
       issued_units / nullif(mean_stock, 0) AS turns
FROM levels LEFT JOIN issued USING (stock_item_id)
