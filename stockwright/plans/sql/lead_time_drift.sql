WITH sorted AS (
  SELECT stock_item_id, list_sort(list(CAST(receipt_date - order_date AS INT))) AS leads
  FROM (${read_purchase_lines}) JOIN (${read_purchase_orders}) USING (purchase_order_id)
  WHERE receipt_date >= order_date
  GROUP BY ALL
)
SELECT stock_item_id, len(leads) AS receipt_count, leads[1] AS fastest_days,
       leads[(receipt_count + 1) // 2] AS median_days,
       leads[(9 * receipt_count + 9) // 10] AS p90_days,
       lead_time_days, median_days - lead_time_days AS drift_days
FROM sorted JOIN (${read_items}) USING (stock_item_id)
WHERE receipt_count >= 3
