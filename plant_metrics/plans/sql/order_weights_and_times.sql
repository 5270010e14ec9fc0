-- Every production order with its released weight, steps, first and last work, hours and project hours.
WITH released AS (
  SELECT o.order_id, ROUND(SUM(d.qty), 2) AS weight
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE o.released_at IS NOT NULL
    AND d.item_code IS NOT NULL AND d.item_code <> 55955
    AND s.warehouse_id IN (590, 591)
    AND r.work_center_id IN (53, 40)
  GROUP BY o.order_id
),
steps AS (
  SELECT order_id, COUNT(*) AS steps,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM time_entry e WHERE e.step_id = r.step_id)) AS worked
  FROM routing_step r
  GROUP BY order_id
),
work AS (
  SELECT r.order_id, MIN(e.logged_at) AS first_at, MAX(e.logged_at) AS last_at, COALESCE(SUM(e.minutes), 0) AS m
  FROM routing_step r
  JOIN time_entry e ON e.step_id = r.step_id
  GROUP BY r.order_id
),
project AS (
  SELECT r.order_id, COALESCE(SUM(e.minutes), 0) AS m
  FROM routing_step r
  JOIN time_entry e ON e.step_id = r.step_id
  JOIN order_project p ON p.order_id = r.order_id
  WHERE p.employee_id = 1461
  GROUP BY r.order_id
)
SELECT o.order_id, o.order_no, o.created_at, o.released_at,
       CAST(COALESCE(released.weight, 0) AS DECIMAL(28,2)) AS released_weight,
       COALESCE(steps.steps, 0) AS steps, COALESCE(steps.worked, 0) AS steps_worked,
       work.first_at AS first_logged_at, work.last_at AS last_logged_at,
       -- Whole hundredths of an hour from ten-thousandths of a minute, halves away from zero.
       CAST(SIGN(COALESCE(work.m, 0)) * ((CAST(ABS(COALESCE(work.m, 0)) * 10000 AS HUGEINT) + 3000) // 6000) AS DECIMAL(18,0)) * 0.01 AS hours,
       CAST(SIGN(COALESCE(project.m, 0)) * ((CAST(ABS(COALESCE(project.m, 0)) * 10000 AS HUGEINT) + 3000) // 6000) AS DECIMAL(18,0)) * 0.01 AS project_hours
FROM production_order o
LEFT JOIN released ON released.order_id = o.order_id
LEFT JOIN steps ON steps.order_id = o.order_id
LEFT JOIN work ON work.order_id = o.order_id
LEFT JOIN project ON project.order_id = o.order_id
