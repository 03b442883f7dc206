SELECT file_path, line_no, table_name,
       generate_subscripts(header, 1) AS place,
       unnest(header) AS column_name,
       unnest(list_resize(fields, len(header))) AS value
FROM (${export_records})
