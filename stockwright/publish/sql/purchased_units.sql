quantity * (
  SELECT greatest(max(${whole:quantity_per_outer}), 1)
  FROM ${stock_items} AS item
  WHERE item.stock_item_id = line.stock_item_id
)
