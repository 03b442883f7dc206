WITH changes AS (
  SELECT ${item_fields} FROM (${newest_records}) WHERE file_name = 'Warehouse.StockItems.csv'
),
merged AS (
  SELECT * FROM changes UNION ALL SELECT * FROM stock_items ANTI JOIN changes USING (stock_item_id)
),
different AS (SELECT * FROM merged EXCEPT SELECT * FROM stock_items)
SELECT stock_item_id, stock_item_name, supplier_id, color_id, lead_time_days, unit_price,
       CASE WHEN stock_item_id NOT IN (SELECT stock_item_id FROM stock_items) THEN 'inserted'
            WHEN stock_item_id IN (SELECT stock_item_id FROM different) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged
