SELECT row_number() OVER (ORDER BY supplier_id NULLS FIRST) AS position, supplier_id
FROM (SELECT DISTINCT supplier_id FROM purchase_orders)
ORDER BY position
