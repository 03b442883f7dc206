CREATE OR REPLACE VIEW ${object:movement_enriched}
COMMENT 'Stock movements with the names of their item, type, customer and supplier.'
AS
-- Orders and invoices add no column, only rows where they list an id twice. They come first,
-- while the rows are narrow, and the long item names come late.
-- Many movements lack an order, invoice, supplier or customer. The second test of those joins
-- changes no match, but spreads such rows over the tasks by their own id.
SELECT stock_item_transaction_id, stock_item_id, stock_item_name,
       transaction_type_id, transaction_type_name, customer_id, customer_name, invoice_id,
       supplier_id, supplier_name, purchase_order_id, transaction_occurred_when, quantity
FROM ${stock_movements}
LEFT JOIN (SELECT purchase_order_id AS purchase FROM ${purchase_orders})
  ON purchase_order_id = purchase
 AND coalesce(purchase_order_id, stock_item_transaction_id) = purchase
LEFT JOIN (SELECT invoice_id AS invoice FROM ${sales_invoices})
  ON invoice_id = invoice AND coalesce(invoice_id, stock_item_transaction_id) = invoice
LEFT JOIN (SELECT supplier_id AS supplier, supplier_name FROM ${purchasing_suppliers})
  ON supplier_id = supplier AND coalesce(supplier_id, stock_item_transaction_id) = supplier
LEFT JOIN (SELECT customer_id AS customer, customer_name FROM ${sales_customers})
  ON customer_id = customer AND coalesce(customer_id, stock_item_transaction_id) = customer
LEFT JOIN (SELECT stock_item_id, stock_item_name FROM ${stock_items}) USING (stock_item_id)
LEFT JOIN ${transaction_types} USING (transaction_type_id)
