SELECT supplier_id, CAST(date_trunc('quarter', receipt_date) AS DATE) AS quarter_start,
       count(*) AS line_count,
       avg(if(receipt_date <= expected_date, 1, 0)) AS on_time_rate,
       avg(if(received_outers >= ordered_outers, 1, 0)) AS in_full_rate,
       avg(receipt_date - expected_date) FILTER (receipt_date > expected_date) AS mean_days_late,
       coalesce(sum(received_outers * price), 0) AS spend
FROM (${read_purchase_lines}) JOIN (${read_purchase_orders}) USING (purchase_order_id)
WHERE receipt_date IS NOT NULL AND supplier_id IS NOT NULL AND expected_date IS NOT NULL
GROUP BY ALL
