-- The ledger summed per item and day; undated and overdue rows count today.
SELECT *, inflow - outflow AS net_quantity,
       CAST(sum(inflow - outflow) OVER (PARTITION BY stock_item_id ORDER BY day) AS BIGINT)
         AS balance
FROM (
  SELECT stock_item_id, greatest(coalesce(inventory_impact_date, ${today}), ${today}) AS day,
         CAST(coalesce(sum(quantity) FILTER (order_type <> 'SALES'), 0) AS BIGINT) AS inflow,
         CAST(coalesce(sum(-quantity) FILTER (order_type = 'SALES'), 0) AS BIGINT) AS outflow
  FROM (${ledger_rows})
  GROUP BY ALL
)
