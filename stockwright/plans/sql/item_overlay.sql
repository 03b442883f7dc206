SELECT stock_item_id,
       CASE stock_item_id WHEN 204 THEN 'Wheat Thins' WHEN 98 THEN 'Free Range Eggs'
            ELSE stock_item_name END AS stock_item_name,
       if(stock_item_id IN (204, 98), 18, color_id) AS color_id,
       supplier_id, unit_price
FROM stock_items
