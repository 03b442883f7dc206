-- The ledger with each row's position and both kinds of expected quantity.
WITH open_lines AS (
  SELECT 'SALES' AS order_type, * FROM (${sales_unfilled})
  UNION ALL
  SELECT 'PURCHASE', * FROM (${purchase_unfilled}) WHERE purchase_order_id <> 2074
),
entries AS (
  SELECT * FROM open_lines
  UNION ALL
  SELECT 'ON-HAND', NULL, NULL, stock_item_id, ${whole:quantity_on_hand}, ${today}
  FROM stock_holdings
  WHERE ${whole:quantity_on_hand} < 1000 OR stock_item_id IN (SELECT stock_item_id FROM open_lines)
),
numbered AS (
  SELECT row_number() OVER (
           PARTITION BY stock_item_id
           ORDER BY inventory_impact_date NULLS FIRST, order_type, order_id NULLS FIRST,
                    order_line_id NULLS FIRST, quantity NULLS FIRST
         ) AS position, *
  FROM entries
),
balanced AS (
  SELECT *, quantity + coalesce(lag(quantity) OVER in_item, 0) AS two_row,
         CAST(sum(coalesce(quantity, 0)) OVER in_item AS BIGINT) AS running
  FROM numbered
  WINDOW in_item AS (PARTITION BY stock_item_id ORDER BY position)
)
SELECT balanced.*, stock_item_name, supplier_id AS stock_supplier_id,
       CAST(${whole:lead_time_days} AS INT) AS stock_lead_time_days
FROM balanced JOIN stock_items USING (stock_item_id)
