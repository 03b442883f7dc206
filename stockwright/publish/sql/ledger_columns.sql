position BIGINT, order_type STRING, order_id BIGINT, order_line_id BIGINT, stock_item_id BIGINT,
quantity BIGINT, inventory_impact_date DATE, expected_quantity_on_hand BIGINT,
stock_item_name STRING, stock_supplier_id BIGINT, stock_lead_time_days INT
