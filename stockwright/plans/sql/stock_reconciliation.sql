WITH books AS (
  SELECT stock_item_id, CAST(sum(quantity) AS BIGINT) AS book_quantity
  FROM (${read_movements})
  WHERE stock_item_id IS NOT NULL AND quantity IS NOT NULL
  GROUP BY ALL
)
SELECT stock_item_id, quantity_on_hand, book_quantity,
       quantity_on_hand - book_quantity AS difference,
       CASE WHEN quantity_on_hand IS NULL THEN 'no_holding'
            WHEN book_quantity IS NULL THEN 'no_movements'
            WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'surplus'
            ELSE 'loss' END AS status
FROM books FULL JOIN (${read_holdings}) USING (stock_item_id)
