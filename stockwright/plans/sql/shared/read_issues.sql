SELECT stock_item_transaction_id, stock_item_id, occurred_at, day, -quantity AS units
FROM (${read_movements})
WHERE customer_id IS NOT NULL AND quantity < 0 AND stock_item_id IS NOT NULL AND day IS NOT NULL
