SELECT DISTINCT CAST(${whole:field['ColdRoomSensorNumber']} AS INT) AS sensor_number,
       ${time:field['RecordedWhen']} AS recorded_at,
       ${dec2:field['Temperature']} AS temperature
FROM (${export_records})
WHERE sound AND file_name = 'Warehouse.ColdRoomTemperatures.csv'
  AND sensor_number IS NOT NULL AND recorded_at IS NOT NULL AND temperature IS NOT NULL
