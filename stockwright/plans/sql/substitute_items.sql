WITH variants AS (
  SELECT stock_item_id, unit_price, quantity_on_hand,
         trim(regexp_replace(lower(split_part(stock_item_name, '(', 1)), ' +', ' ', 'g'), ' ')
           AS product,
         stock_item_id IN (SELECT stock_item_id FROM (${first_shortage})) AS is_short
  FROM (${read_items}) LEFT JOIN (${read_holdings}) USING (stock_item_id)
  WHERE stock_item_name <> 'NULL' AND product <> ''
),
pairs AS (
  SELECT wanted.stock_item_id, offered.stock_item_id AS substitute_id,
         offered.quantity_on_hand AS substitute_on_hand,
         CAST(abs(wanted.unit_price - offered.unit_price) AS DECIMAL(18, 2)) AS price_gap
  FROM variants AS wanted JOIN variants AS offered USING (product)
  WHERE wanted.is_short AND NOT offered.is_short AND offered.quantity_on_hand > 0
)
SELECT stock_item_id,
       CAST(row_number() OVER (
         PARTITION BY stock_item_id ORDER BY price_gap NULLS LAST, substitute_id
       ) AS INT) AS position,
       substitute_id, substitute_on_hand, price_gap
FROM pairs
QUALIFY position <= 3
