-- Consumed weight and movement rows per calendar month and stock item, rounded once.
WITH monthly AS (
  SELECT CAST(date_trunc('month', m.moved_at) AS DATE) AS month_start, m.stock_item_id,
         COUNT(*) AS rows, CAST(ROUND(SUM(m.qty), 2) AS DECIMAL(28,2)) AS consumed_weight
  FROM stock_movement m
  JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1')
    AND m.source_warehouse_id IN (590, 591)
  GROUP BY 1, 2
)
SELECT * FROM monthly
