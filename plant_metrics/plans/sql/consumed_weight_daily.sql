-- Rounded consumed weight per movement instant.
SELECT m.moved_at AS day, CAST(ROUND(SUM(m.qty), 2) AS DECIMAL(28,2)) AS weight
FROM stock_movement m
JOIN stock_item s ON s.stock_item_id = m.stock_item_id
WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
  AND m.type_code IN ('REP', 'REQ', 'AJ1')
  AND m.source_warehouse_id IN (590, 591)
GROUP BY m.moved_at
ORDER BY day
