-- Every distinct description of an item, from the loaded lookup tables and a published view.
WITH items AS (
  SELECT DISTINCT id AS stock_item_id, StockItemName AS stock_item_name,
         ${id:ColorID} AS color_id, ${id:UnitPackageID} AS unit_package_id,
         ${id:OuterPackageID} AS outer_package_id, ${id:SupplierID} AS supplier_id
  FROM ${loaded:warehouse_stockitems StockItemName ColorID UnitPackageID OuterPackageID SupplierID}
  WHERE id IS NOT NULL
),
packages AS ${loaded:warehouse_packagetypes PackageTypeName},
grouped AS (
  SELECT ${id:StockItemID} AS stock_item_id,
         array_join(sort_array(collect_set(StockGroupName)), '|') AS stock_groups
  FROM ${loaded:warehouse_stockitemstockgroups StockItemID StockGroupID} AS member
  JOIN ${loaded:warehouse_stockgroups StockGroupName} AS named ON named.id = ${id:StockGroupID}
  GROUP BY 1
)
SELECT DISTINCT stock_item_id, stock_item_name, color.ColorName AS color_name,
       unit.PackageTypeName AS unit_package, pack.PackageTypeName AS outer_package,
       supplier_name, average_lead_days, category.SupplierCategoryName AS supplier_category,
       method.DeliveryMethodName AS delivery_method, coalesce(stock_groups, '') AS stock_groups
FROM items
LEFT JOIN grouped USING (stock_item_id)
LEFT JOIN ${object:supplier_lead_time} USING (supplier_id)
LEFT JOIN ${loaded:warehouse_colors ColorName} AS color ON color.id = color_id
LEFT JOIN packages AS unit ON unit.id = unit_package_id
LEFT JOIN packages AS pack ON pack.id = outer_package_id
LEFT JOIN ${loaded:purchasing_suppliercategories SupplierCategoryName} AS category
  ON category.id = supplier_category_id
LEFT JOIN ${loaded:application_deliverymethods DeliveryMethodName} AS method
  ON method.id = delivery_method_id
