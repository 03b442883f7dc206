SELECT DISTINCT stock_item_id, stock_item_name
FROM (${ledger_rows})
WHERE upper(stock_item_name) LIKE '%BR_WN%EGG%'
