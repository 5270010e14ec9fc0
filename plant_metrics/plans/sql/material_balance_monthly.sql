-- Released and consumed weight per calendar month and material, and their difference.
WITH released AS (
  SELECT CAST(date_trunc('month', o.released_at) AS DATE) AS month_start, d.company_item_id, COALESCE(SUM(d.qty), 0) AS weight
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE o.released_at IS NOT NULL
    AND d.item_code IS NOT NULL AND d.item_code <> 55955
    AND s.warehouse_id IN (590, 591)
    AND r.work_center_id IN (53, 40)
  GROUP BY ALL
),
consumed AS (
  SELECT CAST(date_trunc('month', m.moved_at) AS DATE) AS month_start, s.company_item_id, COALESCE(SUM(m.qty), 0) AS weight
  FROM stock_movement m
  JOIN stock_item s ON s.stock_item_id = m.stock_item_id
  WHERE s.item_class_id IS NOT NULL AND s.item_code IS NOT NULL
    AND m.type_code IN ('REP', 'REQ', 'AJ1')
    AND m.source_warehouse_id IN (590, 591)
  GROUP BY ALL
),
rounded AS (
  SELECT month_start, company_item_id,
         CAST(ROUND(COALESCE(r.weight, 0), 2) AS DECIMAL(28,2)) AS released_weight,
         CAST(ROUND(COALESCE(c.weight, 0), 2) AS DECIMAL(28,2)) AS consumed_weight
  FROM released r FULL JOIN consumed c USING (month_start, company_item_id)
)
SELECT *, CAST(released_weight - consumed_weight AS DECIMAL(28,2)) AS difference FROM rounded
