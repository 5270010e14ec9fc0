-- Final state of the stream: the same rows as the batch query.
-- Rounded shipped net weight per shipment close instant.
SELECT c.closed_at AS day, CAST(ROUND(SUM(p.qty * p.net_weight), 2) AS DECIMAL(28,2)) AS weight
FROM shipment c
JOIN shipment_line l ON l.shipment_id = c.shipment_id
JOIN sales_line p ON p.sales_line_id = l.sales_line_id
JOIN commercial_item k ON k.commercial_item_id = p.commercial_item_id
WHERE c.status = 'F' AND c.shipment_no > 264400 AND c.closed_at IS NOT NULL
  AND k.item_type = 'F'
GROUP BY c.closed_at
ORDER BY day
