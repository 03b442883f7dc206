SELECT order_id, customer_id,
       ${dmy:order_date} AS order_date, ${dmy:expected_delivery_date} AS expected_date
FROM sales_orders
