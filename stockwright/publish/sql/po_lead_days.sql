CREATE OR REPLACE VIEW ${object:po_lead_days}
COMMENT 'Purchase orders with the days between ordering and expected delivery.'
AS
SELECT ${object:day_interval}(${iso:expected_delivery_date}, ${iso:order_date})
         AS expected_lead_days,
       *
FROM ${purchase_orders_in_full}
