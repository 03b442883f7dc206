WITH newest AS MATERIALIZED (${newest_records}),
categories AS (
  SELECT id AS customer_category_id,
         nullif(field['CustomerCategoryName'], 'NULL') AS customer_category
  FROM newest WHERE file_name = 'Sales.CustomerCategories.csv'
),
buying_groups AS (
  SELECT id AS buying_group_id, nullif(field['BuyingGroupName'], 'NULL') AS buying_group
  FROM newest WHERE file_name = 'Sales.BuyingGroups.csv'
),
facts AS (
  SELECT *, CAST(quantity AS DECIMAL(20, 0)) * unit_price AS amount
  FROM (${read_sales_lines}) JOIN (${read_sales_orders}) USING (order_id)
  WHERE amount IS NOT NULL AND order_date IS NOT NULL
)
SELECT strftime(order_date, '%Y-%m') AS month, customer_category, buying_group,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(amount) AS revenue, sum(amount * coalesce(rate, 0) * 0.01) AS tax
FROM facts
LEFT JOIN (SELECT stock_item_id, ${dec3:tax_rate} AS rate FROM stock_items) USING (stock_item_id)
LEFT JOIN sales_customers USING (customer_id)
LEFT JOIN categories USING (customer_category_id)
LEFT JOIN buying_groups USING (buying_group_id)
GROUP BY ALL
