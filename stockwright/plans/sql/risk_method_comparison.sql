WITH converted AS (
  SELECT stock_item_id, two_row, running,
         sum(coalesce(quantity, 0) * if(order_type = 'PURCHASE', pack, 1))
           OVER (PARTITION BY stock_item_id ORDER BY position) AS in_units
  FROM (${ledger_rows}) JOIN (${read_items}) USING (stock_item_id)
)
SELECT stock_item_id, min(two_row) AS lowest_two_row, min(running) AS lowest_running,
       CAST(min(in_units) AS BIGINT) AS lowest_in_units,
       CASE WHEN lowest_in_units < 0 THEN 'short'
            WHEN lowest_running < 0 THEN 'short_in_outers'
            WHEN lowest_two_row < 0 THEN 'false_alarm'
            ELSE 'safe' END AS verdict
FROM converted
GROUP BY stock_item_id
