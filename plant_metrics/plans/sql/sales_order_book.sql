-- Weight ordered, shipped and still open of every sales order with finished items.
WITH lines AS (
  SELECT l.sales_order_no, l.qty * l.net_weight AS weight,
         (SELECT MIN(s.closed_at) FROM shipment_line k JOIN shipment s ON s.shipment_id = k.shipment_id
          WHERE k.sales_line_id = l.sales_line_id AND s.status = 'F') AS first_at,
         (SELECT MAX(s.closed_at) FROM shipment_line k JOIN shipment s ON s.shipment_id = k.shipment_id
          WHERE k.sales_line_id = l.sales_line_id AND s.status = 'F') AS last_at
  FROM sales_line l
  WHERE l.commercial_item_id IN (SELECT commercial_item_id FROM commercial_item WHERE item_type = 'F')
),
book AS (
  SELECT sales_order_no, COUNT(*) AS lines, COUNT(first_at) AS shipped_lines,
         CAST(COALESCE(ROUND(SUM(weight), 2), 0) AS DECIMAL(28,2)) AS ordered,
         CAST(COALESCE(ROUND(SUM(weight) FILTER (WHERE first_at IS NOT NULL), 2), 0) AS DECIMAL(28,2)) AS shipped,
         MIN(first_at) AS first_at, MAX(last_at) AS last_at
  FROM lines GROUP BY sales_order_no
)
SELECT sales_order_no, lines, shipped_lines, ordered AS ordered_weight, shipped AS shipped_weight,
       CAST(ordered - shipped AS DECIMAL(28,2)) AS open_weight, first_at AS first_closed_at, last_at AS last_closed_at
FROM book
