-- Figures of the monthly report beside their values with every source row counted once.
WITH months AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(last_day(d) AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(d)
),
items AS (SELECT commercial_item_id FROM commercial_item WHERE item_type = 'F'),
closed AS (
  SELECT l.sales_line_id, c.closed_at
  FROM shipment c JOIN shipment_line l ON l.shipment_id = c.shipment_id
  WHERE c.status = 'F' AND c.shipment_no > 264400 AND c.closed_at IS NOT NULL
),
demand_once AS (
  SELECT DISTINCT d.* FROM material_demand d
  WHERE d.item_code IS NOT NULL AND d.item_code <> 55955
    AND d.company_item_id IN (SELECT company_item_id FROM stock_item WHERE warehouse_id IN (590, 591))
    AND d.order_id IN (SELECT r.order_id FROM routing_step r JOIN step_detail x ON x.step_id = r.step_id
                       WHERE r.work_center_id IN (53, 40))
),
movement_once AS (
  SELECT DISTINCT * FROM stock_movement
  WHERE type_code IN ('REP', 'REQ', 'AJ1') AND source_warehouse_id IN (590, 591)
    AND stock_item_id IN (SELECT stock_item_id FROM stock_item WHERE item_class_id IS NOT NULL AND item_code IS NOT NULL)
),
entry_once AS (SELECT DISTINCT * FROM time_entry WHERE logged_at <= TIMESTAMP '2027-01-04 08:00:00'),
repeated_step AS (
  SELECT r.step_id FROM routing_step r
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id WHERE p.employee_id = 1461
),
weights(metric, way, instant, value) AS (
  SELECT 'released_weight', 'once', o.released_at, SUM(d.qty)
  FROM demand_once d JOIN production_order o ON o.order_id = d.order_id GROUP BY o.released_at
  UNION ALL
  SELECT 'released_weight', 'all', o.released_at, SUM(d.qty)
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE d.item_code IS NOT NULL AND d.item_code <> 55955 AND s.warehouse_id IN (590, 591) AND r.work_center_id IN (53, 40)
  GROUP BY o.released_at
  UNION ALL
  SELECT 'consumed_weight', 'once', moved_at, SUM(qty) FROM movement_once GROUP BY moved_at
  UNION ALL
  SELECT 'consumed_weight', 'all', m.moved_at, SUM(m.qty)
  FROM stock_movement m JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1') AND m.source_warehouse_id IN (590, 591)
  GROUP BY m.moved_at
  UNION ALL
  SELECT 'shipped_weight', 'once', f.closed_at, SUM(p.qty * p.net_weight)
  FROM (SELECT DISTINCT * FROM sales_line) p
  JOIN items k ON k.commercial_item_id = p.commercial_item_id
  JOIN (SELECT sales_line_id, MIN(closed_at) AS closed_at FROM closed GROUP BY sales_line_id) f ON f.sales_line_id = p.sales_line_id
  GROUP BY f.closed_at
  UNION ALL
  SELECT 'shipped_weight', 'all', c.closed_at, SUM(p.qty * p.net_weight)
  FROM closed c JOIN sales_line p ON p.sales_line_id = c.sales_line_id
  JOIN items k ON k.commercial_item_id = p.commercial_item_id
  GROUP BY c.closed_at
),
minutes(metric, way, logged_at, value) AS (
  SELECT 'total_hours', 'once', logged_at, minutes FROM entry_once
  UNION ALL
  SELECT 'total_hours', 'all', logged_at, minutes FROM time_entry WHERE logged_at <= TIMESTAMP '2027-01-04 08:00:00'
  UNION ALL
  SELECT 'project_hours', 'once', logged_at, minutes FROM entry_once WHERE step_id IN (SELECT step_id FROM repeated_step)
  UNION ALL
  SELECT 'project_hours', 'all', e.logged_at, e.minutes
  FROM time_entry e JOIN repeated_step r ON r.step_id = e.step_id WHERE e.logged_at <= TIMESTAMP '2027-01-04 08:00:00'
),
hours AS (
  SELECT metric, way, CAST(date_trunc('month', logged_at) AS DATE) AS period_start, SUM(value) AS m
  FROM minutes WHERE value IS NOT NULL GROUP BY ALL
),
figures AS (
  SELECT p.period_start, w.metric, w.way, SUM(CAST(ROUND(w.value, 2) AS DECIMAL(28,2))) AS value
  FROM months p JOIN weights w ON w.instant >= CAST(p.period_start AS TIMESTAMP) AND w.instant <= CAST(p.period_end AS TIMESTAMP)
  GROUP BY ALL
  UNION ALL
  SELECT period_start, metric, way,
         CAST(SIGN(m) * ((CAST(ABS(m) * 10000 AS HUGEINT) + 3000) // 6000) AS DECIMAL(18,0)) * 0.01
  FROM hours
),
five AS (
  SELECT p.period_start, n.metric,
         COALESCE(MAX(f.value) FILTER (WHERE f.way = 'all'), 0) AS reported,
         COALESCE(MAX(f.value) FILTER (WHERE f.way = 'once'), 0) AS once
  FROM months p
  CROSS JOIN (VALUES ('released_weight'), ('consumed_weight'), ('shipped_weight'), ('project_hours'), ('total_hours')) n(metric)
  LEFT JOIN figures f ON f.period_start = p.period_start AND f.metric = n.metric
  GROUP BY ALL
),
six AS (
  SELECT * FROM five
  UNION ALL
  SELECT t.period_start, 'other_hours', t.reported - p.reported, t.once - p.once
  FROM five t JOIN five p ON p.period_start = t.period_start AND p.metric = 'project_hours'
  WHERE t.metric = 'total_hours'
)
SELECT period_start, metric, CAST(reported AS DECIMAL(28,2)) AS reported, CAST(once AS DECIMAL(28,2)) AS counted_once,
       CAST(reported - once AS DECIMAL(28,2)) AS overcount
FROM six
