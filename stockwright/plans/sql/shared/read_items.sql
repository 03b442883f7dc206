SELECT stock_item_id, stock_item_name, supplier_id,
       CAST(${whole:lead_time_days} AS INT) AS lead_time_days,
       greatest(coalesce(${whole:quantity_per_outer}, 1), 1) AS pack,
       ${whole:is_chiller_stock} AS is_chiller_stock,
       ${dec2:unit_price} AS unit_price
FROM stock_items
