SELECT DISTINCT table_name, unnest(header) AS column_name FROM (${export_files})
