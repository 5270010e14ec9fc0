-- Report months whose project hours exceed total hours.
WITH months AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(last_day(d) AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(d)
),
project_rows AS (
  SELECT e.logged_at, e.minutes
  FROM time_entry e
  JOIN routing_step r ON r.step_id = e.step_id
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id
  WHERE p.employee_id = 1461
),
sums AS (SELECT p.period_start, (SELECT SUM(x.minutes) FROM time_entry x
          WHERE date_trunc('month', x.logged_at) = CAST(p.period_start AS TIMESTAMP)
            AND x.logged_at <= TIMESTAMP '2027-01-04 08:00:00') AS tot, (SELECT SUM(x.minutes) FROM project_rows x
          WHERE date_trunc('month', x.logged_at) = CAST(p.period_start AS TIMESTAMP)
            AND x.logged_at <= TIMESTAMP '2027-01-04 08:00:00') AS prj
         FROM months p),
h AS (SELECT period_start, CAST(COALESCE(CAST(CAST(CASE WHEN prj >= 0 THEN (CAST(CAST(prj AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(prj) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS project_hours, CAST(COALESCE(CAST(CAST(CASE WHEN tot >= 0 THEN (CAST(CAST(tot AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(tot) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS total_hours FROM sums)
SELECT period_start, project_hours, total_hours, CAST(total_hours - project_hours AS DECIMAL(28,2)) AS other_hours
FROM h WHERE total_hours - project_hours < 0
