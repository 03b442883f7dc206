SELECT stock_item_id, day,
       CAST(sum(greatest(quantity, 0)) AS BIGINT) AS units_in,
       CAST(sum(greatest(-quantity, 0)) AS BIGINT) AS units_out,
       CAST(sum(sum(quantity)) OVER (PARTITION BY stock_item_id ORDER BY day) AS BIGINT)
         AS closing_balance
FROM (${read_movements})
WHERE stock_item_id IS NOT NULL AND day IS NOT NULL AND quantity IS NOT NULL
GROUP BY stock_item_id, day
