-- The ledger's six tables as far as it reads them, taken from a relation `chosen` of records.
new_items AS (SELECT ${item_fields} FROM chosen WHERE file_name = 'Warehouse.StockItems.csv'),
new_holdings AS (
  SELECT ${id:field['StockItemID']} AS stock_item_id, field['QuantityOnHand'] AS quantity_on_hand
  FROM chosen WHERE file_name = 'Warehouse.StockItemHoldings.csv'
),
new_sales_orders AS (
  SELECT ${id:field['OrderID']} AS order_id, field['ExpectedDeliveryDate'] AS expected_delivery_date
  FROM chosen WHERE file_name = 'Sales.Orders.csv'
),
new_sales_lines AS (
  SELECT ${id:field['OrderLineID']} AS order_line_id, ${id:field['OrderID']} AS order_id,
         ${id:field['StockItemID']} AS stock_item_id, field['Quantity'] AS quantity,
         field['PickingCompletedWhen'] AS picking_completed_when
  FROM chosen WHERE file_name = 'Sales.OrderLines.csv'
),
new_purchase_orders AS (
  SELECT ${id:field['PurchaseOrderID']} AS purchase_order_id,
         field['ExpectedDeliveryDate'] AS expected_delivery_date
  FROM chosen WHERE file_name = 'Purchasing.PurchaseOrders.csv'
),
new_purchase_lines AS (
  SELECT ${id:field['PurchaseOrderLineID']} AS purchase_order_line_id,
         ${id:field['PurchaseOrderID']} AS purchase_order_id,
         ${id:field['StockItemID']} AS stock_item_id, field['OrderedOuters'] AS ordered_outers,
         field['LastReceiptDate'] AS last_receipt_date
  FROM chosen WHERE file_name = 'Purchasing.PurchaseOrderLines.csv'
)
