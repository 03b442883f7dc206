CREATE OR REPLACE VIEW ${object:stock_ledger}
COMMENT 'Stock on hand and open lines per item. The expected quantity adds just the row before.'
AS
SELECT * EXCEPT (position, is_short) FROM (${whole_ledger})
