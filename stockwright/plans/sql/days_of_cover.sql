WITH sold AS (
  SELECT stock_item_id, sum(units) FILTER (day >= DATE '2016-03-03') AS recent,
         max(day) AS last_issue_date
  FROM (${read_issues}) WHERE day <= ${today}
  GROUP BY ALL
)
SELECT stock_item_id, quantity_on_hand, CAST(coalesce(recent, 0) AS BIGINT) AS recent_units,
       last_issue_date, greatest(quantity_on_hand, 0) * 90 / recent AS cover_days,
       CASE WHEN quantity_on_hand <= 0 THEN 'out'
            WHEN recent_units = 0 THEN 'dead'
            WHEN cover_days < lead_time_days THEN 'below_lead_time'
            ELSE 'covered' END AS status
FROM (${read_holdings})
LEFT JOIN sold USING (stock_item_id)
LEFT JOIN (${read_items}) USING (stock_item_id)
WHERE quantity_on_hand IS NOT NULL
