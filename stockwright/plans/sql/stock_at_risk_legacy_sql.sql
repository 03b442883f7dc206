SELECT order_type AS OrderType,
       CAST(order_id AS VARCHAR) AS OrderID,
       CAST(order_line_id AS VARCHAR) AS OrderLineID,
       CAST(stock_item_id AS VARCHAR) AS StockItemID,
       quantity AS Quantity,
       inventory_impact_date AS InventoryImpactDate,
       expected_quantity_on_hand AS ExpectedQuantityOnHand,
       stock_item_name AS StockItemName,
       CAST(stock_supplier_id AS VARCHAR) AS Stock_SupplierID,
       stock_lead_time_days AS Stock_LeadTimeDays
FROM (${stock_at_risk})
ORDER BY StockItemID, position
