SELECT stock_item_id,
       ${whole:quantity_on_hand} AS quantity_on_hand,
       ${dec2:last_cost_price} AS last_cost_price,
       ${whole:reorder_level} AS reorder_level,
       ${whole:target_stock_level} AS target_stock_level
FROM stock_holdings
