-- Calendar month before each release date.
WITH dates AS (
  SELECT DISTINCT CAST(released_at AS DATE) AS as_of FROM production_order WHERE released_at IS NOT NULL
)
SELECT as_of, CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS period_start, CAST(last_day(CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE)) AS DATE) AS period_end FROM dates
