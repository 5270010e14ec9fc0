-- Total, project and other hours for every month with logged time.
WITH project_rows AS (
  SELECT e.logged_at, e.minutes
  FROM time_entry e
  JOIN routing_step r ON r.step_id = e.step_id
  JOIN production_order o ON o.order_id = r.order_id
  JOIN order_project p ON p.order_id = o.order_id
  WHERE p.employee_id = 1461
),
tot AS (SELECT CAST(date_trunc('month', x.logged_at) AS DATE) AS month_start, SUM(x.minutes) AS s
        FROM time_entry x GROUP BY 1),
prj AS (SELECT CAST(date_trunc('month', x.logged_at) AS DATE) AS month_start, SUM(x.minutes) AS s
        FROM project_rows x GROUP BY 1),
both_ AS (SELECT COALESCE(t.month_start, p.month_start) AS month_start, t.s AS ts, p.s AS ps
          FROM tot t FULL OUTER JOIN prj p ON t.month_start = p.month_start)
SELECT month_start, CAST(COALESCE(CAST(CAST(CASE WHEN ts >= 0 THEN (CAST(CAST(ts AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(ts) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS total_hours, CAST(COALESCE(CAST(CAST(CASE WHEN ps >= 0 THEN (CAST(CAST(ps AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(ps) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS project_hours,
       CAST(CAST(COALESCE(CAST(CAST(CASE WHEN ts >= 0 THEN (CAST(CAST(ts AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(ts) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) - CAST(COALESCE(CAST(CAST(CASE WHEN ps >= 0 THEN (CAST(CAST(ps AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(ps) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)), 0) AS DECIMAL(28,2)) AS DECIMAL(28,2)) AS other_hours
FROM both_
