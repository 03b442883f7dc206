WITH calendar AS (
  SELECT stock_item_id, lead_time_days, DATE '2015-06-02' + CAST(unnest(range(365)) AS INT) AS day
  FROM (${read_items}) WHERE lead_time_days >= 0
),
daily AS (
  SELECT stock_item_id, lead_time_days, day, coalesce(sum(units), 0) AS units
  FROM calendar LEFT JOIN (${read_issues}) USING (stock_item_id, day)
  GROUP BY ALL
)
SELECT stock_item_id, lead_time_days, avg(units) AS mean_demand, stddev_samp(units) AS sd_demand,
       1.645 * sd_demand * sqrt(lead_time_days) AS safety_units,
       mean_demand * lead_time_days + safety_units AS reorder_point
FROM daily
GROUP BY stock_item_id, lead_time_days
