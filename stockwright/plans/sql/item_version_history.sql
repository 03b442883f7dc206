WITH states AS (
  SELECT *, NULL AS file_path, 0 AS line_no FROM stock_items
  UNION ALL
  SELECT ${item_fields}, file_path, line_no
  FROM (${export_records}) WHERE sound AND file_name = 'Warehouse.StockItems.csv'
),
openings AS (
  SELECT stock_item_id, file_path, line_no,
         struct_pack(
           stock_item_name, color_id,
           lead_time_days := CAST(${whole:lead_time_days} AS INT), unit_price := ${dec2:unit_price}
         ) AS tracked
  FROM states
  QUALIFY tracked IS DISTINCT FROM
    lag(tracked) OVER (PARTITION BY stock_item_id ORDER BY file_path NULLS FIRST, line_no)
)
SELECT stock_item_id, CAST(row_number() OVER in_order AS INT) AS version, tracked.*,
       file_path AS from_file, lead(file_path) OVER in_order AS to_file,
       to_file IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY stock_item_id ORDER BY file_path NULLS FIRST, line_no)
