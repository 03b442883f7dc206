WITH overdue AS (
  SELECT *, ${today} - expected_date AS days_overdue
  FROM (${read_purchase_lines}) JOIN (${read_purchase_orders}) USING (purchase_order_id)
  WHERE is_open AND purchase_order_id <> 2074 AND expected_date < ${today}
)
SELECT supplier_id,
       CASE WHEN days_overdue > 90 THEN '91+' WHEN days_overdue > 30 THEN '31-90'
            WHEN days_overdue > 7 THEN '8-30' ELSE '1-7' END AS bucket,
       count(*) AS line_count,
       count(DISTINCT purchase_order_id) AS order_count,
       CAST(coalesce(sum(ordered_outers), 0) AS BIGINT) AS outers,
       coalesce(sum(ordered_outers * price), 0) AS open_value,
       CAST(max(days_overdue) AS INT) AS max_days_overdue
FROM overdue
GROUP BY ALL
