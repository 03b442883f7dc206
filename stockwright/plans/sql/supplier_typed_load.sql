SELECT id AS supplier_id,
       nullif(field['SupplierName'], 'NULL') AS supplier_name,
       nullif(field['SupplierReference'], 'NULL') AS supplier_reference,
       ${id:field['DeliveryMethodID']} AS delivery_method_id,
       CAST(${whole:field['PaymentDays']} AS INT) AS payment_days,
       ${dec7:field['DeliveryLocationLat']} AS delivery_location_lat,
       ${dec7:field['DeliveryLocationLong']} AS delivery_location_long
FROM (${newest_records})
WHERE file_name = 'Purchasing.Suppliers.csv'
