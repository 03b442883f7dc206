WITH files AS (
  SELECT *, first(file_path) OVER same_name AS baseline_path, first(header) OVER same_name AS base
  FROM (${export_files})
  WINDOW same_name AS (PARTITION BY file_name ORDER BY file_path)
),
widths AS (
  SELECT file_path, count(*) AS found, count(*) FILTER (len(fields) <> len(header)) AS wrong
  FROM (${export_records})
  GROUP BY ALL
)
SELECT file_path, baseline_path,
       array_to_string(list_sort([n FOR n IN header IF n NOT IN base]), ',') AS added_columns,
       array_to_string(list_sort([n FOR n IN base IF n NOT IN header]), ',') AS missing_columns,
       [n FOR n IN header IF n IN base] <> [n FOR n IN base IF n IN header] AS reordered,
       coalesce(found, 0) AS record_count, coalesce(wrong, 0) AS wrong_width_count
FROM files LEFT JOIN widths USING (file_path)
