SELECT stock_item_id, day, balance, greatest(min(balance) OVER from_here, 0) AS available
FROM (${ledger_days})
WINDOW from_here AS (
  PARTITION BY stock_item_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
