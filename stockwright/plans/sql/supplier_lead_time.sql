SELECT *
FROM purchasing_suppliers
LEFT JOIN (
  SELECT supplier_id, floor(avg(expected_lead_days) + 0.5) AS average_lead_days
  FROM (${po_lead_days})
  GROUP BY ALL
) USING (supplier_id)
