SELECT row_number() OVER (ORDER BY supplier_id NULLS FIRST, purchase_order_id) AS position, *
FROM purchase_orders
ORDER BY position
