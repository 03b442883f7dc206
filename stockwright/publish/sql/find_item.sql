CREATE OR REPLACE FUNCTION ${object:find_item}(
  fragment STRING COMMENT 'Part of an item name, in any case. No character is a wildcard.'
)
RETURNS TABLE (position BIGINT, stock_item_id BIGINT, stock_item_name STRING)
COMMENT 'The items of the ledger whose name holds the fragment, in the text order of their ids.'
RETURN
  -- Ids are grouped by their first 5, 10 and 15 digits. Each group is placed within the one around
  -- it, so no window sees more than five digits' worth of rows, however alike the ids are.
  WITH found AS (
    SELECT stock_item_id, stock_item_name, place, digits, left(id, digits) AS block
    FROM (
      SELECT *, row_number() OVER (PARTITION BY left(id, 15) ORDER BY id, stock_item_name) AS place
      FROM (SELECT *, string(stock_item_id) AS id FROM (${ledger_items}))
      WHERE contains(upper(stock_item_name), upper(fragment))
    )
    LATERAL VIEW explode(array(5, 10, 15)) levels AS digits
  )
  SELECT place + sum(rows_before) AS position, stock_item_id, stock_item_name
  FROM found
  JOIN (
    SELECT digits, block,
           sum(size) OVER (PARTITION BY digits, left(block, digits - 5) ORDER BY block) - size
             AS rows_before
    FROM (SELECT digits, block, count(*) AS size FROM found GROUP BY digits, block)
  ) USING (digits, block)
  GROUP BY stock_item_id, stock_item_name, place
  ORDER BY position
