SELECT * EXCLUDE (position) FROM (${two_row_ledger})
