WITH marked AS (
  SELECT *, min(inventory_impact_date) FILTER (running < 0) OVER (PARTITION BY stock_item_id)
              AS first_short_date
  FROM (${ledger_rows})
)
SELECT DISTINCT order_line_id AS purchase_order_line_id, order_id AS purchase_order_id,
       stock_item_id, quantity, inventory_impact_date AS expected_delivery_date, first_short_date,
       stock_lead_time_days AS lead_time_days,
       ${today} + stock_lead_time_days AS earliest_date,
       CAST(inventory_impact_date - first_short_date AS INT) AS days_to_advance
FROM marked
WHERE order_type = 'PURCHASE' AND inventory_impact_date > first_short_date
  AND stock_lead_time_days BETWEEN 0 AND first_short_date - ${today}
