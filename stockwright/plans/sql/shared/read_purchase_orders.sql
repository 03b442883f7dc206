SELECT purchase_order_id, supplier_id,
       ${iso:order_date} AS order_date, ${iso:expected_delivery_date} AS expected_date
FROM purchase_orders
