SELECT count(DISTINCT supplier_id) AS supplier_count, count(*) AS order_count,
       count(*) - count(supplier_id) AS orders_without_supplier
FROM purchase_orders
