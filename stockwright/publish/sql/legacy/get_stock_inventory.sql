CREATE OR REPLACE FUNCTION ${legacy:get_stock_inventory}(
  ItemID STRING COMMENT 'The id of an item, as find_stockitemid gives it.'
)
RETURNS TABLE
COMMENT 'The stock on hand and the expected sales and purchases of one item, in date order.'
RETURN
  -- As in item_inventory, this filter stays before the windows in a LATERAL call.
  WITH changes AS (SELECT * FROM (${stock_changes}) WHERE ~stock_item_id = ~${id:ItemID})
  SELECT ${ledger_row}
  FROM (${numbered_ledger})
  WHERE stock_item_id = ${id:ItemID}
  ORDER BY position
