WITH days AS (
  SELECT *, min(day) FILTER (balance < 0) OVER (PARTITION BY stock_item_id) AS first_short_date
  FROM (${ledger_days})
)
SELECT stock_item_id, first_short_date,
       min(day) FILTER (day > first_short_date AND balance >= 0) AS recovery_date,
       min(balance) AS lowest_balance,
       first(day ORDER BY balance, day) AS lowest_date,
       last(balance ORDER BY day) AS final_balance
FROM days
WHERE first_short_date IS NOT NULL
GROUP BY stock_item_id, first_short_date
