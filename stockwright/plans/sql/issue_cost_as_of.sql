WITH prices AS (
  SELECT stock_item_id, receipt_date AS day, purchase_order_line_id, price
  FROM (${read_purchase_lines})
  WHERE price IS NOT NULL AND receipt_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY stock_item_id, receipt_date ORDER BY purchase_order_line_id DESC
  ) = 1
)
SELECT stock_item_transaction_id, stock_item_id, day AS issue_date, units, purchase_order_line_id,
       price AS price_per_outer, CAST(units * price AS DOUBLE) / coalesce(pack, 1) AS cost
FROM (${read_issues})
ASOF LEFT JOIN prices USING (stock_item_id, day)
LEFT JOIN (${read_items}) USING (stock_item_id)
