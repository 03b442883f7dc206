CREATE OR REPLACE FUNCTION ${object:item_inventory}(
  item_id BIGINT COMMENT 'The id of an item, as find_item gives it.'
)
RETURNS TABLE (${ledger_columns})
COMMENT 'The stock on hand and the expected sales and purchases of one item, in date order.'
RETURN
  -- In a LATERAL call Spark applies a plain equality last. It has to leave this form in place, so
  -- only the items that were asked for reach the windows.
  WITH changes AS (SELECT * FROM (${stock_changes}) WHERE ~stock_item_id = ~item_id)
  SELECT * EXCEPT (is_short)
  FROM (${numbered_ledger})
  WHERE stock_item_id = item_id
  ORDER BY position
