-- The ledger of the rows in `changes`, with each row's position and whether its item is ever short.
-- A stored definition cannot sample its input, so two fixed rules keep its groups small:
-- 1. The copies of a row are counted before any shuffle, and written out again in runs at the end.
-- 2. An item's rows are cut into blocks by day, type and range of order ids, and these into pieces
--    by order and range of line ids. Each level sees only one summary of each part below it.
WITH counted AS (
  SELECT stock_item_id, order_line_id, quantity, count(*) AS copies,
         struct(inventory_impact_date, order_type, shiftright(order_id, 16) AS orders) AS block,
         struct(order_id, shiftright(order_line_id, ${line_bits}) AS lines) AS piece
  FROM changes
  GROUP BY stock_item_id, inventory_impact_date, order_type, order_id, order_line_id, quantity
),
inside AS (
  SELECT *, (sum(copies) OVER in_piece) - copies + 1 AS place,
         lag(quantity) OVER in_piece AS quantity_before
  FROM counted
  WINDOW in_piece AS (PARTITION BY stock_item_id, block, piece ORDER BY order_line_id, quantity)
),
pieces AS (
  SELECT *, (sum(size) OVER in_block) - size AS rows_in_block,
         lag(last_quantity) OVER in_block AS quantity_in_block
  FROM (
    SELECT stock_item_id, block, piece, sum(copies) AS size,
           sum(if(quantity IS NULL, copies, 0)) AS blanks,
           min_by(quantity, place) AS first_quantity, max_by(quantity, place) AS last_quantity,
           min(quantity + least(if(place > 1, zeroifnull(quantity_before), NULL),
                                if(copies > 1, quantity, NULL))) AS lowest_after_first
    FROM inside
    GROUP BY stock_item_id, block, piece
  )
  WINDOW in_block AS (PARTITION BY stock_item_id, block ORDER BY piece)
),
blocks AS (
  SELECT *, (sum(size) OVER in_item) - size AS rows_before,
         lag(last_quantity) OVER in_item AS quantity_carried
  FROM (
    SELECT stock_item_id, block, sum(size) AS size, sum(blanks) AS blanks,
           min_by(first_quantity, rows_in_block) AS first_quantity,
           max_by(last_quantity, rows_in_block) AS last_quantity,
           min(least(if(rows_in_block > 0, first_quantity + zeroifnull(quantity_in_block), NULL),
                     lowest_after_first)) AS lowest_after_first
    FROM pieces
    GROUP BY stock_item_id, block
  )
  WINDOW in_item AS (PARTITION BY stock_item_id ORDER BY block)
),
described AS (
  SELECT stock_item_id, block, quantity_carried, has_open_lines, is_short,
         if(has_open_lines, rows_before, -blanks) AS rows_before,
         stock_item_name, supplier_id AS stock_supplier_id,
         int(${whole:lead_time_days}) AS stock_lead_time_days
  FROM (
    SELECT *, bool_or(block.order_type <> 'ON-HAND') OVER of_item AS has_open_lines,
           bool_or(least(first_quantity + zeroifnull(quantity_carried), lowest_after_first) < 0)
             OVER of_item AS is_short
    FROM blocks
    WINDOW of_item AS (PARTITION BY stock_item_id)
  )
  JOIN ${stock_items} USING (stock_item_id)
),
-- Without open lines only low holdings stay; those without a quantity sort first and drop out.
runs AS (
  SELECT *, explode(sequence(0, copies - 1, ${copies_per_run})) AS first_copy
  FROM described
  JOIN pieces USING (stock_item_id, block)
  JOIN inside USING (stock_item_id, block, piece)
  WHERE has_open_lines OR quantity < ${low_stock}
  DISTRIBUTE BY stock_item_id, order_line_id, first_copy
)
SELECT rows_before + rows_in_block + place + copy AS position,
       block.order_type, piece.order_id, order_line_id, stock_item_id, quantity,
       block.inventory_impact_date,
       quantity + zeroifnull(CASE WHEN copy > 0 THEN quantity
                                  WHEN place > 1 THEN quantity_before
                                  WHEN rows_in_block > 0 THEN quantity_in_block
                                  ELSE quantity_carried END) AS expected_quantity_on_hand,
       stock_item_name, stock_supplier_id, stock_lead_time_days, is_short
FROM runs
LATERAL VIEW explode(sequence(first_copy, least(first_copy + ${copies_per_run}, copies) - 1))
  run AS copy
