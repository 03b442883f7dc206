WITH labelled AS (
  SELECT strftime(day, '%Y-%m') AS month, transaction_type_id,
         coalesce(is_chiller_stock = 1, false) AS chilled, quantity
  FROM (${read_movements}) LEFT JOIN (${read_items}) USING (stock_item_id)
  WHERE day IS NOT NULL AND quantity IS NOT NULL
)
SELECT CAST(grouping(month, transaction_type_id, chilled) AS INT) AS level,
       month, transaction_type_id, chilled, count(*) AS movement_count,
       CAST(sum(greatest(quantity, 0)) AS BIGINT) AS units_in,
       CAST(sum(greatest(-quantity, 0)) AS BIGINT) AS units_out
FROM labelled
GROUP BY CUBE (month, transaction_type_id, chilled)
HAVING count(*) > 0
