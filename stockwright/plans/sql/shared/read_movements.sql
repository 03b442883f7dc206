SELECT stock_item_transaction_id, stock_item_id, transaction_type_id, customer_id,
       purchase_order_id,
       ${time:transaction_occurred_when} AS occurred_at,
       CAST(occurred_at AS DATE) AS day,
       ${whole:quantity} AS quantity
FROM (SELECT DISTINCT * FROM stock_movements)
