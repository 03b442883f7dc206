WITH days AS (${ledger_days}),
calendar AS (
  SELECT stock_item_id, ${today} + CAST(unnest(range(31)) AS INT) AS day
  FROM (SELECT DISTINCT stock_item_id FROM days)
)
SELECT stock_item_id, day, coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow,
       CAST(sum(coalesce(net_quantity, 0)) OVER (PARTITION BY stock_item_id ORDER BY day) AS BIGINT)
         AS balance
FROM calendar LEFT JOIN days USING (stock_item_id, day)
