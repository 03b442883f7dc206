CREATE OR REPLACE FUNCTION ${object:stock_at_risk}()
RETURNS TABLE (${ledger_columns})
COMMENT 'The whole ledger of every item whose expected quantity ever falls below zero.'
RETURN
  SELECT * EXCEPT (is_short)
  FROM (${whole_ledger})
  WHERE is_short
  ORDER BY string(stock_item_id), position
