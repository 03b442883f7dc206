CREATE OR REPLACE FUNCTION ${legacy:find_stockitemid}(
  stock_name_fragment STRING COMMENT 'Part of an item name, in any case; _ and % are wildcards.'
)
RETURNS TABLE
COMMENT 'The items of the ledger whose name holds the fragment, in the text order of their ids.'
RETURN
  SELECT string(stock_item_id) AS StockItemID, stock_item_name AS StockItemName
  FROM (${ledger_items})
  WHERE like(upper(stock_item_name), upper(concat('%', stock_name_fragment, '%')))
  ORDER BY StockItemID
