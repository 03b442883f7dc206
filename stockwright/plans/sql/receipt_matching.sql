WITH booked AS (
  SELECT purchase_order_id, stock_item_id,
         sum(coalesce(received_outers, 0) * coalesce(pack, 1)) AS units
  FROM (${read_purchase_lines}) LEFT JOIN (${read_items}) USING (stock_item_id)
  GROUP BY ALL
),
moved AS (
  SELECT purchase_order_id, stock_item_id, sum(coalesce(quantity, 0)) AS units
  FROM (${read_movements})
  GROUP BY ALL
)
SELECT purchase_order_id, stock_item_id,
       CAST(coalesce(booked.units, 0) AS BIGINT) AS booked_units,
       CAST(coalesce(moved.units, 0) AS BIGINT) AS moved_units,
       CASE WHEN booked.units IS NULL THEN 'no_line'
            WHEN moved.units IS NULL THEN 'no_movement'
            ELSE 'differs' END AS status
FROM booked FULL JOIN moved USING (purchase_order_id, stock_item_id)
WHERE purchase_order_id IS NOT NULL AND stock_item_id IS NOT NULL AND booked_units <> moved_units
