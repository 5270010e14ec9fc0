-- Monthly project hours for every employee with order project links.
WITH sums AS (
  SELECT CAST(date_trunc('month', e.logged_at) AS DATE) AS month_start, p.employee_id, SUM(e.minutes) AS s
  FROM time_entry e
  JOIN routing_step r ON r.step_id = e.step_id
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id
  GROUP BY 1, 2)
SELECT month_start, employee_id, CAST(CAST(CASE WHEN s >= 0 THEN (CAST(CAST(s AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(s) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)) AS hours FROM sums
