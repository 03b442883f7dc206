WITH unreadable AS (
  SELECT file_path, line_no, arg_min(column_name, place) AS first_bad
  FROM (${export_cells})
  WHERE value <> 'NULL' AND CASE
    WHEN ends_with(column_name, 'ID') THEN ${id:value} IS NULL
    WHEN column_name IN (
      'LeadTimeDays', 'QuantityPerOuter', 'IsChillerStock', 'QuantityOnHand',
      'LastStocktakeQuantity', 'ReorderLevel', 'TargetStockLevel', 'Quantity', 'PaymentDays',
      'OrderedOuters', 'ReceivedOuters', 'ColdRoomSensorNumber'
    ) THEN ${whole:value} IS NULL
    WHEN column_name IN (
      'UnitPrice', 'RecommendedRetailPrice', 'LastCostPrice', 'ExpectedUnitPricePerOuter',
      'Temperature'
    ) THEN ${dec2:value} IS NULL
    WHEN column_name IN ('TaxRate', 'TypicalWeightPerUnit') THEN ${dec3:value} IS NULL
    WHEN column_name IN ('DeliveryLocationLat', 'DeliveryLocationLong') THEN ${dec7:value} IS NULL
    WHEN column_name IN ('TransactionOccurredWhen', 'PickingCompletedWhen', 'RecordedWhen')
      THEN ${time:value} IS NULL
    WHEN column_name IN ('OrderDate', 'ExpectedDeliveryDate', 'LastReceiptDate', 'InvoiceDate')
      THEN if(starts_with(table_name, 'sales'), ${dmy:value}, ${iso:value}) IS NULL
  END
  GROUP BY ALL
)
SELECT file_path, line_no, table_name,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN NOT sound THEN 'key'
            ELSE 'value' END AS reason,
       CASE reason WHEN 'key' THEN header[1] WHEN 'value' THEN first_bad END AS column_name,
       line_text
FROM (${export_records}) LEFT JOIN unreadable USING (file_path, line_no)
WHERE NOT sound OR first_bad IS NOT NULL
