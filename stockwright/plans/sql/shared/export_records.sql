-- One row per record; `field` maps the header names to its values.
SELECT line.*, header,
       map(header, list_resize(fields, len(header))) AS field,
       len(fields) = len(header) AND ${id:fields[1]} IS NOT NULL AS sound
FROM (${split_lines}) AS line JOIN (${export_files}) USING (file_path)
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
