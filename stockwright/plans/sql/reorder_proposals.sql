WITH positions AS (
  SELECT stock_item_id, supplier_id, pack, reorder_level, target_stock_level,
         any_value(quantity_on_hand)
           + CAST(coalesce(sum(quantity * if(order_type = 'PURCHASE', pack, 1)), 0) AS BIGINT)
           AS stock_position
  FROM (${read_items})
  JOIN (${read_holdings}) USING (stock_item_id)
  LEFT JOIN (SELECT * FROM (${ledger_rows}) WHERE order_type <> 'ON-HAND') USING (stock_item_id)
  GROUP BY ALL
)
SELECT stock_item_id, supplier_id, stock_position,
       (target_stock_level - stock_position - 1) // pack + 1 AS order_outers,
       order_outers * pack AS order_units
FROM positions
WHERE stock_position <= reorder_level AND stock_position < target_stock_level
