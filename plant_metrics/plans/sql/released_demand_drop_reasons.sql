-- Each demand row once, under the first released-weight condition it fails, in the order checked.
WITH orders AS (
  SELECT order_id, MAX(CASE WHEN released_at IS NOT NULL THEN 1 ELSE 0 END) AS released
  FROM production_order GROUP BY order_id),
routed AS (
  SELECT DISTINCT r.order_id FROM routing_step r JOIN step_detail x ON x.step_id = r.step_id
  WHERE r.work_center_id IN (53, 40)),
stocked AS (
  SELECT DISTINCT company_item_id FROM stock_item WHERE warehouse_id IN (590, 591)),
reasons AS (
  SELECT d.qty,
         CASE WHEN o.order_id IS NULL THEN 'order_missing'
              WHEN o.released = 0 THEN 'order_not_released'
              WHEN d.item_code IS NULL THEN 'item_code_missing'
              WHEN d.item_code = 55955 THEN 'item_code_excluded'
              WHEN s.company_item_id IS NULL THEN 'no_stock_in_release_warehouse'
              WHEN r.order_id IS NULL THEN 'no_routing_at_release_work_center'
              ELSE 'counted' END AS reason
  FROM material_demand d
  LEFT JOIN orders o ON o.order_id = d.order_id
  LEFT JOIN routed r ON r.order_id = d.order_id
  LEFT JOIN stocked s ON s.company_item_id = d.company_item_id)
SELECT reason, COUNT(*) AS demand_rows, CAST(SUM(qty) AS DECIMAL(38,4)) AS qty
FROM reasons GROUP BY reason
