SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name,
       lower(replace(left(file_name, -4), '.', '_')) AS table_name,
       [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(
          if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ';',
          '("(?:[^"]|"")*"|[^;]*);', 1
        )] AS fields
FROM export_lines
WHERE ends_with(file_path, '.csv')
