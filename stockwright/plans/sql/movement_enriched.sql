SELECT stock_item_transaction_id, stock_item_id, stock_item_name,
       transaction_type_id, transaction_type_name, customer_id, customer_name, invoice_id,
       supplier_id, supplier_name, purchase_order_id, transaction_occurred_when, quantity
FROM stock_movements
LEFT JOIN (SELECT stock_item_id, stock_item_name FROM stock_items) USING (stock_item_id)
LEFT JOIN transaction_types USING (transaction_type_id)
LEFT JOIN sales_customers USING (customer_id)
LEFT JOIN purchasing_suppliers USING (supplier_id)
LEFT JOIN (SELECT invoice_id FROM sales_invoices) USING (invoice_id)
