-- Work week reported by a run on each release date: the latest Monday strictly before it, to Friday.
WITH dates AS (
  SELECT DISTINCT CAST(released_at AS DATE) AS as_of FROM production_order WHERE released_at IS NOT NULL
)
SELECT as_of, CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) AS period_start, CAST(CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) + INTERVAL 4 DAY AS DATE) AS period_end FROM dates
