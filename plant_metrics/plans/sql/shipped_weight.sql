-- Shipped weight per week: sum of the rounded instant values from Monday 00:00 to Friday 00:00.
WITH weeks AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(d + INTERVAL 4 DAY AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) g(d)
),
inst AS (
  SELECT c.closed_at AS day, CAST(ROUND(SUM(p.qty * p.net_weight), 2) AS DECIMAL(28,2)) AS weight
  FROM shipment c
  JOIN shipment_line l ON l.shipment_id = c.shipment_id
  JOIN sales_line p ON p.sales_line_id = l.sales_line_id
  JOIN commercial_item k ON k.commercial_item_id = p.commercial_item_id
  WHERE c.status = 'F' AND c.shipment_no > 264400 AND c.closed_at IS NOT NULL
    AND k.item_type = 'F'
  GROUP BY c.closed_at
)
SELECT p.period_start, p.period_end,
       CAST(COALESCE(SUM(i.weight), 0) AS DECIMAL(28,2)) AS shipped_weight
FROM weeks p
LEFT JOIN inst i
  ON i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)
GROUP BY p.period_start, p.period_end
