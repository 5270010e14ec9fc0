-- Monthly history after a run at 2027-01-04 08:00 (day 4, so due) on an empty history.
WITH released_inst AS (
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
),
months AS (SELECT DATE '2026-12-01' AS period_start, DATE '2026-12-31' AS period_end),
project_rows AS (
  SELECT e.logged_at, e.minutes
  FROM time_entry e
  JOIN routing_step r ON r.step_id = e.step_id
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id
  WHERE p.employee_id = 1461
),
msums AS (
  SELECT p.period_start, p.period_end,
         CAST(COALESCE((SELECT SUM(i.weight) FROM released_inst i
          WHERE i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS released_weight,
         CAST(COALESCE((SELECT SUM(i.weight) FROM consumed_inst i
          WHERE i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS consumed_weight,
         CAST(COALESCE((SELECT SUM(i.weight) FROM shipped_inst i
          WHERE i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS shipped_weight,
         (SELECT SUM(x.minutes) FROM time_entry x
          WHERE date_trunc('month', x.logged_at) = CAST(p.period_start AS TIMESTAMP)
            AND x.logged_at <= TIMESTAMP '2027-01-04 08:00:00') AS tot,
         (SELECT SUM(x.minutes) FROM project_rows x
          WHERE date_trunc('month', x.logged_at) = CAST(p.period_start AS TIMESTAMP)
            AND x.logged_at <= TIMESTAMP '2027-01-04 08:00:00') AS prj
  FROM months p
),
monthly AS (
  SELECT period_start, period_end, released_weight, consumed_weight, shipped_weight,
         CAST(CAST(COALESCE(CAST(CAST(CASE WHEN tot >= 0 THEN (CAST(CAST(tot AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(tot) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) - CAST(COALESCE(CAST(CAST(CASE WHEN prj >= 0 THEN (CAST(CAST(prj AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(prj) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS DECIMAL(28,2)) AS other_hours,
         CAST(COALESCE(CAST(CAST(CASE WHEN prj >= 0 THEN (CAST(CAST(prj AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(prj) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS project_hours,
         CAST(COALESCE(CAST(CAST(CASE WHEN tot >= 0 THEN (CAST(CAST(tot AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(tot) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS total_hours
  FROM msums
)
SELECT * FROM monthly
