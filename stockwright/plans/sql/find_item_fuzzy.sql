-- levenshtein counts bytes, so each letter outside ASCII is first made one byte that matches none.
WITH words AS (
  SELECT stock_item_id, stock_item_name,
         unnest(regexp_extract_all(lower(stock_item_name), '\p{L}+')) AS matched_word
  FROM stock_items
),
searched AS (
  SELECT unnest(['lantren', 'colandar', 'umbrela', 'yogurt', 'jalapeno']) AS search_word, *
  FROM words
)
SELECT *,
       CAST(levenshtein(search_word, regexp_replace(matched_word, '[^a-z]', '#', 'g')) AS INT)
         AS distance
FROM searched
WHERE distance <= 2
QUALIFY row_number() OVER (
  PARTITION BY search_word, stock_item_id ORDER BY distance, matched_word
) = 1
