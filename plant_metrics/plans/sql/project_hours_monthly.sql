-- Project hours per calendar month over the whole history.
WITH project_rows AS (
  SELECT e.logged_at, e.minutes
  FROM time_entry e
  JOIN routing_step r ON r.step_id = e.step_id
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id
  WHERE p.employee_id = 1461
),
sums AS (SELECT CAST(date_trunc('month', x.logged_at) AS DATE) AS month_start, SUM(x.minutes) AS s
         FROM project_rows x GROUP BY 1)
SELECT month_start, CAST(CAST(CASE WHEN s >= 0 THEN (CAST(CAST(s AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(s) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)) AS hours FROM sums
