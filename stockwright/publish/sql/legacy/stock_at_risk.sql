CREATE OR REPLACE FUNCTION ${legacy:stock_at_risk}()
RETURNS TABLE
COMMENT 'The whole ledger of every item whose expected quantity ever falls below zero.'
RETURN
  SELECT ${ledger_row}
  FROM (${whole_ledger})
  WHERE is_short
  ORDER BY StockItemID, position
