SELECT CAST(abs(${iso:expected_delivery_date} - ${iso:order_date}) AS INT) AS expected_lead_days, *
FROM purchase_orders
