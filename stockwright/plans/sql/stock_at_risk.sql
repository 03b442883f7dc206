SELECT * FROM (${two_row_ledger})
QUALIFY min(expected_quantity_on_hand) OVER (PARTITION BY stock_item_id) < 0
ORDER BY CAST(stock_item_id AS VARCHAR), position
