-- Final state of the stream: the same rows as the batch query.
-- All logged hours per calendar month over the whole history.
WITH sums AS (SELECT CAST(date_trunc('month', x.logged_at) AS DATE) AS month_start, SUM(x.minutes) AS s
              FROM time_entry x GROUP BY 1)
SELECT month_start, CAST(CAST(CASE WHEN s >= 0 THEN (CAST(CAST(s AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(s) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)) AS hours FROM sums
