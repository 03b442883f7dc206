WITH history AS (${stock_balance_history}),
calendar AS (
  SELECT stock_item_id, min(day) + CAST(unnest(range(${today} - min(day) + 1)) AS INT) AS day
  FROM history
  GROUP BY stock_item_id
),
empty_days AS (
  SELECT stock_item_id, day, closing_balance,
         day - CAST(row_number() OVER (PARTITION BY stock_item_id ORDER BY day) AS INT) AS spell
  FROM calendar ASOF JOIN history USING (stock_item_id, day)
  WHERE closing_balance <= 0
)
SELECT stock_item_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INT) AS days,
       min(closing_balance) AS lowest_balance, max(day) = ${today} AS ongoing
FROM empty_days
GROUP BY stock_item_id, spell
