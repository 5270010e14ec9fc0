-- All logged hours per month of 2026 through 31 December 2026 12:00.
WITH sums AS (SELECT CAST(date_trunc('month', x.logged_at) AS DATE) AS month_start, SUM(x.minutes) AS s
              FROM time_entry x WHERE x.logged_at >= TIMESTAMP '2026-01-01 00:00:00' AND x.logged_at <= TIMESTAMP '2026-12-31 12:00:00' GROUP BY 1)
SELECT month_start, CAST(month(month_start) AS INTEGER) AS month, CAST(CAST(CASE WHEN s >= 0 THEN (CAST(CAST(s AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(s) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)) AS hours FROM sums
