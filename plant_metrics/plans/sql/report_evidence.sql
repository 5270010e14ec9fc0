-- Every source row behind the figures of the monthly report, with the number of joined rows that it appears in.
WITH months AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(last_day(d) AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(d)
),
weights AS (
  SELECT 'released_weight' AS metric, d.demand_id AS source_id, o.released_at AS counted_at, d.qty AS value
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE d.item_code IS NOT NULL AND d.item_code <> 55955 AND s.warehouse_id IN (590, 591) AND r.work_center_id IN (53, 40)
  UNION ALL
  SELECT 'consumed_weight', m.movement_id, m.moved_at, m.qty
  FROM stock_movement m JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1') AND m.source_warehouse_id IN (590, 591)
  UNION ALL
  SELECT 'shipped_weight', p.sales_line_id, c.closed_at, p.qty * p.net_weight
  FROM shipment c
  JOIN shipment_line l ON l.shipment_id = c.shipment_id
  JOIN sales_line p ON p.sales_line_id = l.sales_line_id
  JOIN commercial_item k ON k.commercial_item_id = p.commercial_item_id
  WHERE c.status = 'F' AND c.shipment_no > 264400 AND k.item_type = 'F'
),
hours AS (
  SELECT 'total_hours' AS metric, entry_id AS source_id, logged_at AS counted_at, minutes AS value FROM time_entry
  UNION ALL
  SELECT 'project_hours', e.entry_id, e.logged_at, e.minutes
  FROM time_entry e
  JOIN routing_step r ON r.step_id = e.step_id
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id
  WHERE p.employee_id = 1461
),
counted AS (
  SELECT m.period_start, w.* FROM months m
  JOIN weights w ON w.counted_at >= CAST(m.period_start AS TIMESTAMP) AND w.counted_at <= CAST(m.period_end AS TIMESTAMP)
  UNION ALL
  SELECT m.period_start, h.* FROM months m
  JOIN hours h ON date_trunc('month', h.counted_at) = m.period_start AND h.counted_at <= TIMESTAMP '2027-01-04 08:00:00'
)
SELECT period_start, metric, source_id, counted_at, COUNT(*) AS times, CAST(SUM(value) AS DECIMAL(38,8)) AS amount
FROM counted GROUP BY period_start, metric, source_id, counted_at
