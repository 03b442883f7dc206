WITH centred AS (
  SELECT *, quantile_disc(units, 0.5) OVER (PARTITION BY stock_item_id) AS median_units
  FROM (${read_issues})
  QUALIFY count(*) OVER (PARTITION BY stock_item_id) >= 10
)
SELECT stock_item_transaction_id, stock_item_id, occurred_at, units, median_units,
       quantile_disc(abs(units - median_units), 0.5) OVER (PARTITION BY stock_item_id) AS spread
FROM centred
QUALIFY units - median_units > 8 * greatest(spread, 1)
