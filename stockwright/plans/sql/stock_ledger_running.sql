SELECT * EXCLUDE (position) FROM (${running_ledger})
