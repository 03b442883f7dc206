SELECT * FROM (${running_ledger})
QUALIFY min(expected_quantity_on_hand) OVER (PARTITION BY stock_item_id) < 0
