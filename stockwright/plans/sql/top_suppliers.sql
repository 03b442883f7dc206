SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, supplier_id) AS INT) AS position,
       supplier_id, supplier_name, count(*) AS order_count
FROM purchase_orders LEFT JOIN purchasing_suppliers USING (supplier_id)
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id, supplier_name
ORDER BY position
LIMIT 10
