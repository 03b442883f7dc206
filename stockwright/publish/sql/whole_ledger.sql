WITH changes AS (${stock_changes})
SELECT * FROM (${numbered_ledger})
