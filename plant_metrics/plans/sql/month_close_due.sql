-- Whether a run on each release date also writes the monthly row (days 1 to 7).
WITH dates AS (
  SELECT DISTINCT CAST(released_at AS DATE) AS as_of FROM production_order WHERE released_at IS NOT NULL
)
SELECT as_of, day(as_of) BETWEEN 1 AND 7 AS due FROM dates
