-- Sales lines the shipped measure counts more than once: qualifying links and distinct shipments.
WITH links AS (
  SELECT l.sales_line_id, l.shipment_id
  FROM shipment_line l
  WHERE EXISTS (SELECT 1 FROM shipment c WHERE c.shipment_id = l.shipment_id AND c.status = 'F'
                AND c.shipment_no > 264400 AND c.closed_at IS NOT NULL)
    AND EXISTS (SELECT 1 FROM sales_line p JOIN commercial_item k ON k.commercial_item_id = p.commercial_item_id
                WHERE p.sales_line_id = l.sales_line_id AND k.item_type = 'F'))
SELECT sales_line_id, COUNT(*) AS links, COUNT(DISTINCT shipment_id) AS shipments
FROM links GROUP BY sales_line_id HAVING COUNT(*) > 1
