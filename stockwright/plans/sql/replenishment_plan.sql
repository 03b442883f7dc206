WITH RECURSIVE days AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY stock_item_id ORDER BY day) AS n
  FROM (${ledger_days}) JOIN (${read_holdings}) USING (stock_item_id)
  WHERE reorder_level >= 0 AND target_stock_level >= reorder_level
),
walk AS (
  SELECT stock_item_id, n, day, net_quantity AS balance_before,
         if(net_quantity < reorder_level, target_stock_level - net_quantity, 0) AS planned_units
  FROM days WHERE n = 1
  UNION ALL
  SELECT d.stock_item_id, d.n, d.day, balance_before + planned_units + net_quantity AS stock,
         if(stock < reorder_level, target_stock_level - stock, 0)
  FROM walk JOIN days AS d ON d.stock_item_id = walk.stock_item_id AND d.n = walk.n + 1
)
SELECT stock_item_id, day AS need_date, balance_before, planned_units,
       CAST(day - ${today} - lead_time_days AS INT) AS slack_days
FROM walk JOIN (${read_items}) USING (stock_item_id)
WHERE planned_units > 0
