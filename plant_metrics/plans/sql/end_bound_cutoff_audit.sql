-- Weight on each week's last day after 00:00, which the week leaves out, next to the reported value.
WITH weeks AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(d + INTERVAL 4 DAY AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) g(d)
),
released_inst AS (
  SELECT o.released_at AS day, CAST(ROUND(SUM(d.qty), 2) AS DECIMAL(28,2)) AS weight
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE o.released_at IS NOT NULL
    AND d.item_code IS NOT NULL AND d.item_code <> 55955
    AND s.warehouse_id IN (590, 591)
    AND r.work_center_id IN (53, 40)
  GROUP BY o.released_at
),
consumed_inst AS (
  SELECT m.moved_at AS day, CAST(ROUND(SUM(m.qty), 2) AS DECIMAL(28,2)) AS weight
  FROM stock_movement m
  JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1')
    AND m.source_warehouse_id IN (590, 591)
  GROUP BY m.moved_at
),
shipped_inst AS (
  SELECT c.closed_at AS day, CAST(ROUND(SUM(p.qty * p.net_weight), 2) AS DECIMAL(28,2)) AS weight
  FROM shipment c
  JOIN shipment_line l ON l.shipment_id = c.shipment_id
  JOIN sales_line p ON p.sales_line_id = l.sales_line_id
  JOIN commercial_item k ON k.commercial_item_id = p.commercial_item_id
  WHERE c.status = 'F' AND c.shipment_no > 264400 AND c.closed_at IS NOT NULL
    AND k.item_type = 'F'
  GROUP BY c.closed_at
)
SELECT p.period_start, 'released_weight' AS metric,
         CAST(COALESCE((SELECT SUM(i.weight) FROM released_inst i WHERE CAST(i.day AS DATE) = p.period_end AND i.day > CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS excluded,
         CAST(COALESCE((SELECT SUM(i.weight) FROM released_inst i
          WHERE i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS reported
  FROM weeks p
UNION ALL
SELECT p.period_start, 'consumed_weight' AS metric,
         CAST(COALESCE((SELECT SUM(i.weight) FROM consumed_inst i WHERE CAST(i.day AS DATE) = p.period_end AND i.day > CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS excluded,
         CAST(COALESCE((SELECT SUM(i.weight) FROM consumed_inst i
          WHERE i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS reported
  FROM weeks p
UNION ALL
SELECT p.period_start, 'shipped_weight' AS metric,
         CAST(COALESCE((SELECT SUM(i.weight) FROM shipped_inst i WHERE CAST(i.day AS DATE) = p.period_end AND i.day > CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS excluded,
         CAST(COALESCE((SELECT SUM(i.weight) FROM shipped_inst i
          WHERE i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS reported
  FROM weeks p
