-- Rounded released weight per release instant over the explicit join combinations.
SELECT o.released_at AS day, CAST(ROUND(SUM(d.qty), 2) AS DECIMAL(28,2)) AS weight
FROM production_order o
JOIN material_demand d ON d.order_id = o.order_id
JOIN stock_item s ON s.company_item_id = d.company_item_id
JOIN routing_step r ON r.order_id = o.order_id
JOIN step_detail x ON x.step_id = r.step_id
WHERE o.released_at IS NOT NULL
  AND d.item_code IS NOT NULL AND d.item_code <> 55955
  AND s.warehouse_id IN (590, 591)
  AND r.work_center_id IN (53, 40)
GROUP BY o.released_at
ORDER BY day
