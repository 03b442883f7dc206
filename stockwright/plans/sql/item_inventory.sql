SELECT * FROM (${two_row_ledger}) WHERE stock_item_id = 98 ORDER BY position
