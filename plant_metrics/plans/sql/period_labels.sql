-- Each distinct work week, its dd/mm/yy label and the label read back (two-digit years as 20yy).
WITH dates AS (
  SELECT DISTINCT CAST(released_at AS DATE) AS as_of FROM production_order WHERE released_at IS NOT NULL
),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) AS period_start, CAST(CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) + INTERVAL 4 DAY AS DATE) AS period_end FROM dates),
labelled AS (
  SELECT period_start, period_end,
         strftime(period_start, '%d/%m/%y') || ' - ' || strftime(period_end, '%d/%m/%y') AS label
  FROM weeks)
SELECT period_start, period_end, label,
       make_date(2000 + CAST(substr(label, 7, 2) AS INTEGER), CAST(substr(label, 4, 2) AS INTEGER),
                 CAST(substr(label, 1, 2) AS INTEGER)) AS parsed_start,
       make_date(2000 + CAST(substr(label, 18, 2) AS INTEGER), CAST(substr(label, 15, 2) AS INTEGER),
                 CAST(substr(label, 12, 2) AS INTEGER)) AS parsed_end
FROM labelled
