SELECT * EXCLUDE (running) RENAME (two_row AS expected_quantity_on_hand) FROM (${ledger_rows})
