-- Consumed rows of each week recorded after the following Monday 08:00 report run.
WITH weeks AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(d + INTERVAL 4 DAY AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) g(d)
),
rows_ AS (
  SELECT m.moved_at, m.recorded_at, m.qty
  FROM stock_movement m
  JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1')
    AND m.source_warehouse_id IN (590, 591))
SELECT p.period_start, COUNT(*) AS late_rows, CAST(ROUND(SUM(x.qty), 2) AS DECIMAL(28,2)) AS late_qty
FROM weeks p JOIN rows_ x
  ON x.moved_at >= CAST(p.period_start AS TIMESTAMP) AND x.moved_at <= CAST(p.period_end AS TIMESTAMP)
WHERE x.recorded_at > CAST(p.period_start AS TIMESTAMP) + INTERVAL 7 DAY + INTERVAL 8 HOUR
GROUP BY p.period_start
