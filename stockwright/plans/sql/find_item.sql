SELECT row_number() OVER (ORDER BY CAST(stock_item_id AS VARCHAR)) AS position, *
FROM (SELECT DISTINCT stock_item_id, stock_item_name FROM (${ledger_rows}))
WHERE contains(upper(stock_item_name), 'BROWN EGGS')
ORDER BY position
