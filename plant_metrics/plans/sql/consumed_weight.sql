-- Consumed weight per week: sum of the rounded instant values from Monday 00:00 to Friday 00:00.
WITH weeks AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(d + INTERVAL 4 DAY AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) g(d)
),
inst AS (
  SELECT m.moved_at AS day, CAST(ROUND(SUM(m.qty), 2) AS DECIMAL(28,2)) AS weight
  FROM stock_movement m
  JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1')
    AND m.source_warehouse_id IN (590, 591)
  GROUP BY m.moved_at
)
SELECT p.period_start, p.period_end,
       CAST(COALESCE(SUM(i.weight), 0) AS DECIMAL(28,2)) AS consumed_weight
FROM weeks p
LEFT JOIN inst i
  ON i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)
GROUP BY p.period_start, p.period_end
