-- Per file name and id, the last sound record in export order.
SELECT *, ${id:fields[1]} AS id
FROM (${export_records})
WHERE sound
QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY file_path DESC, line_no DESC) = 1
