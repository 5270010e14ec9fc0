-- Period a single-report run covers: previous month on days 1 to 7, else the work week.
WITH dates AS (
  SELECT DISTINCT CAST(released_at AS DATE) AS as_of FROM production_order WHERE released_at IS NOT NULL
)
SELECT as_of,
       CASE WHEN day(as_of) BETWEEN 1 AND 7 THEN 'month' ELSE 'week' END AS kind,
       CASE WHEN day(as_of) BETWEEN 1 AND 7 THEN CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) ELSE CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) END AS period_start,
       CASE WHEN day(as_of) BETWEEN 1 AND 7 THEN CAST(last_day(CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE)) AS DATE)
            ELSE CAST(CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) + INTERVAL 4 DAY AS DATE) END AS period_end
FROM dates
