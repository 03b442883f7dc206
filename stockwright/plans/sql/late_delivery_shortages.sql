WITH orders AS (${read_purchase_orders}),
delays AS (
  SELECT supplier_id,
         list_sort(list(greatest(receipt_date - expected_date, 0)))[(count(*) * 9 + 9) // 10]
           AS delay
  FROM (${read_purchase_lines}) JOIN orders USING (purchase_order_id)
  WHERE receipt_date - expected_date IS NOT NULL
  GROUP BY supplier_id
),
flows AS (
  SELECT stock_item_id, is_late,
         coalesce(quantity, 0) * if(order_type = 'PURCHASE', pack, 1) AS quantity,
         greatest(coalesce(inventory_impact_date, ${today}), ${today})
           + CAST(if(is_late AND order_type = 'PURCHASE', coalesce(delay, 0), 0) AS INT) AS day
  FROM (SELECT *, unnest([false, true]) AS is_late FROM (${ledger_rows}))
  JOIN (SELECT stock_item_id, pack FROM (${read_items})) USING (stock_item_id)
  LEFT JOIN orders ON order_id = purchase_order_id
  LEFT JOIN delays USING (supplier_id)
),
shortages AS (
  SELECT stock_item_id, is_late, min(day) AS short_date, CAST(min(balance) AS BIGINT) AS lowest
  FROM (
    SELECT *, sum(quantity) OVER (PARTITION BY stock_item_id, is_late ORDER BY day) AS balance
    FROM flows
  )
  WHERE balance < 0
  GROUP BY ALL
)
SELECT stock_item_id, late.short_date AS first_short_date, late.lowest AS lowest_balance,
       planned.short_date AS planned_short_date, planned.lowest AS planned_lowest_balance
FROM (SELECT * FROM shortages WHERE is_late) AS late
LEFT JOIN (SELECT * FROM shortages WHERE NOT is_late) AS planned USING (stock_item_id)
WHERE coalesce(late.short_date < planned.short_date OR late.lowest < planned.lowest, true)
