WITH flows AS (
  SELECT stock_item_id, greatest(coalesce(inventory_impact_date, ${today}), ${today}) AS day,
         sum(coalesce(quantity, 0) * if(order_type = 'PURCHASE', pack, 1)) AS net
  FROM (${ledger_rows}) JOIN (${read_items}) USING (stock_item_id)
  GROUP BY ALL
),
balances AS (
  SELECT *, CAST(sum(net) OVER (PARTITION BY stock_item_id ORDER BY day) AS BIGINT) AS balance
  FROM flows
),
days AS (
  SELECT *, min(day) FILTER (balance < 0) OVER (PARTITION BY stock_item_id) AS first_short_date
  FROM balances
)
SELECT stock_item_id, first_short_date,
       min(day) FILTER (day > first_short_date AND balance >= 0) AS recovery_date,
       min(balance) AS lowest_balance,
       first(day ORDER BY balance, day) AS lowest_date,
       last(balance ORDER BY day) AS final_balance
FROM days
WHERE first_short_date IS NOT NULL
GROUP BY stock_item_id, first_short_date
