WITH inflows AS (
  SELECT stock_item_id, ${today} - day AS age, units_in,
         sum(units_in) OVER (PARTITION BY stock_item_id ORDER BY day DESC) - units_in AS newer
  FROM (${stock_balance_history})
  WHERE day <= ${today}
),
layers AS (
  SELECT stock_item_id, quantity_on_hand, age,
         if(newer < quantity_on_hand, least(units_in, quantity_on_hand - newer), 0) AS units
  FROM (${read_holdings}) LEFT JOIN inflows USING (stock_item_id)
  WHERE quantity_on_hand > 0
)
SELECT stock_item_id, quantity_on_hand,
       CAST(sum(if(age <= 30, units, 0)) AS BIGINT) AS units_0_30,
       CAST(sum(if(age BETWEEN 31 AND 90, units, 0)) AS BIGINT) AS units_31_90,
       CAST(sum(if(age BETWEEN 91 AND 365, units, 0)) AS BIGINT) AS units_91_365,
       CAST(sum(if(age > 365, units, 0)) AS BIGINT) AS units_over_365,
       CAST(quantity_on_hand - sum(units) AS BIGINT) AS units_unexplained
FROM layers
GROUP BY stock_item_id, quantity_on_hand
