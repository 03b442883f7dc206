WITH exported AS (
  SELECT ${id:fields[1]} AS id, ${id:field['StockItemID']} AS stock_item_id,
         ${time:field['TransactionOccurredWhen']} AS occurred_at,
         ${whole:field['Quantity']} AS quantity
  FROM (${export_records})
  WHERE sound AND file_name = 'Warehouse.StockItemTransactions.csv'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, line_no) = 1
),
kept AS (
  SELECT stock_item_id, occurred_at, quantity, false AS added FROM (${read_movements})
  UNION ALL
  SELECT stock_item_id, occurred_at, quantity, true
  FROM exported WHERE id NOT IN (SELECT stock_item_transaction_id FROM stock_movements)
)
SELECT coalesce(strftime(occurred_at, '%Y-%m'), 'unknown') AS month, count(*) AS movement_count,
       count(*) FILTER (added) AS added_count, count(DISTINCT stock_item_id) AS item_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS net_quantity
FROM kept
GROUP BY ALL
