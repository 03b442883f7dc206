WITH days AS (
  SELECT stock_item_id, day, CAST(sum(units) AS DOUBLE) AS units,
         CAST(day - lag(day) OVER (PARTITION BY stock_item_id ORDER BY day) AS DOUBLE) AS gap
  FROM (${read_issues})
  GROUP BY stock_item_id, day
),
smoothed AS (
  SELECT stock_item_id, count(*) AS demand_days,
         list_reduce(list(units ORDER BY day), lambda so_far, x: 0.1 * x + 0.9 * so_far)
           AS smoothed_units,
         list_reduce(list(gap ORDER BY day)[2:], lambda so_far, x: 0.1 * x + 0.9 * so_far)
           AS smoothed_gap
  FROM days
  GROUP BY stock_item_id
  HAVING count(*) >= 2
)
SELECT *, smoothed_units / smoothed_gap AS daily_rate FROM smoothed
