SELECT 'day_interval' AS object_name, 'scalar_function' AS object_kind,
       CAST(coalesce(sum(expected_lead_days), 0) AS BIGINT) AS result
FROM (${po_lead_days})
UNION ALL SELECT 'po_lead_days', 'view', count(*) FROM (${po_lead_days})
UNION ALL SELECT 'supplier_lead_time', 'view', count(*) FROM (${supplier_lead_time})
UNION ALL SELECT 'movement_enriched', 'view', count(*) FROM (${movement_enriched})
UNION ALL SELECT 'purchase_unfilled', 'view', count(*) FROM (${purchase_unfilled})
UNION ALL SELECT 'sales_unfilled', 'view', count(*) FROM (${sales_unfilled})
UNION ALL SELECT 'stock_ledger', 'view', count(*) FROM (${stock_ledger})
UNION ALL SELECT 'find_item', 'table_function', count(*) FROM (${find_item})
UNION ALL SELECT 'item_inventory', 'table_function', count(*) FROM (${item_inventory})
UNION ALL SELECT 'stock_at_risk', 'table_function', count(*) FROM (${stock_at_risk})
