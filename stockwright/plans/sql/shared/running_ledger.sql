SELECT * EXCLUDE (two_row) RENAME (running AS expected_quantity_on_hand) FROM (${ledger_rows})
