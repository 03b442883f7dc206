-- The items that have a ledger. Finding them takes no balances.
SELECT stock_item_id, stock_item_name
FROM ${stock_items}
SEMI JOIN (
  SELECT DISTINCT stock_item_id FROM (${stock_changes}) WHERE needs_attention
) USING (stock_item_id)
