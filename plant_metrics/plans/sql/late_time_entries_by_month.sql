-- Time entries of each month recorded after 08:00 on the first day of the next month.
WITH months AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(last_day(d) AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(d)
),
sums AS (
  SELECT p.period_start, COUNT(*) AS late_rows, SUM(e.minutes) AS s
  FROM months p JOIN time_entry e ON date_trunc('month', e.logged_at) = CAST(p.period_start AS TIMESTAMP)
  WHERE e.recorded_at > CAST(p.period_start AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 8 HOUR
  GROUP BY p.period_start)
SELECT period_start, late_rows, CAST(CAST(CASE WHEN s >= 0 THEN (CAST(CAST(s AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000
            ELSE -((CAST(CAST(-(s) AS DECIMAL(18,4)) * 10000 AS HUGEINT) * 2 + 6000) // 12000) END
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)) AS late_hours FROM sums
