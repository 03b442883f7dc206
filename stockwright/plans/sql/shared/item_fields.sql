${id:field['StockItemID']} AS stock_item_id, field['StockItemName'] AS stock_item_name,
${id:field['SupplierID']} AS supplier_id, ${id:field['ColorID']} AS color_id,
${id:field['UnitPackageID']} AS unit_package_id, ${id:field['OuterPackageID']} AS outer_package_id,
field['Brand'] AS brand, field['Size'] AS size, field['LeadTimeDays'] AS lead_time_days,
field['QuantityPerOuter'] AS quantity_per_outer, field['IsChillerStock'] AS is_chiller_stock,
field['Barcode'] AS barcode, field['TaxRate'] AS tax_rate, field['UnitPrice'] AS unit_price,
field['RecommendedRetailPrice'] AS recommended_retail_price,
field['TypicalWeightPerUnit'] AS typical_weight_per_unit
