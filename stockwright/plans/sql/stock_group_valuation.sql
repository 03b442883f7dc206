WITH memberships AS (
  SELECT DISTINCT ${id:field['StockItemID']} AS stock_item_id,
         ${id:field['StockGroupID']} AS stock_group_id
  FROM (${export_records})
  WHERE sound AND file_name = 'Warehouse.StockItemStockGroups.csv' AND stock_group_id IS NOT NULL
),
group_names AS (
  SELECT id AS stock_group_id, field['StockGroupName'] AS stock_group_name
  FROM (${newest_records}) WHERE file_name = 'Warehouse.StockGroups.csv'
),
valued AS (
  SELECT stock_group_id, quantity_on_hand * last_cost_price AS worth,
         count(*) OVER (PARTITION BY stock_item_id) AS shares
  FROM (${read_holdings}) LEFT JOIN memberships USING (stock_item_id)
  WHERE quantity_on_hand > 0 AND last_cost_price > 0
)
SELECT stock_group_id, stock_group_name, count(*) AS item_count, sum(worth) AS stock_value,
       sum(CAST(worth AS DOUBLE) / shares) AS shared_value
FROM valued LEFT JOIN group_names USING (stock_group_id)
GROUP BY ALL
