CREATE OR REPLACE VIEW ${object:supplier_lead_time}
COMMENT 'Suppliers with the mean lead days promised on their purchase orders.'
AS
SELECT *
FROM ${purchasing_suppliers_in_full} AS supplier
LEFT JOIN (
  SELECT supplier_id, round(avg(expected_lead_days)) AS average_lead_days
  FROM ${object:po_lead_days}
  GROUP BY supplier_id
) AS promised USING (supplier_id)
