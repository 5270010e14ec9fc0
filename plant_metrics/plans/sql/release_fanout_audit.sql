-- Per released order: step pairs, matched demand rows, join combinations and both quantities.
WITH pairs AS (
  SELECT r.order_id, COUNT(*) AS step_pairs
  FROM routing_step r JOIN step_detail x ON x.step_id = r.step_id
  WHERE r.work_center_id IN (53, 40) GROUP BY r.order_id),
matched AS (
  SELECT d.order_id, d.qty,
         (SELECT COUNT(*) FROM stock_item s
          WHERE s.company_item_id = d.company_item_id AND s.warehouse_id IN (590, 591)) AS stock_rows
  FROM material_demand d
  WHERE d.item_code IS NOT NULL AND d.item_code <> 55955),
dem AS (
  SELECT order_id, COUNT(*) AS demand_rows, SUM(qty) AS demand_qty FROM matched
  WHERE stock_rows > 0 GROUP BY order_id),
combos AS (
  SELECT o.order_id, COUNT(*) AS combinations, SUM(d.qty) AS counted_qty
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE o.released_at IS NOT NULL
    AND d.item_code IS NOT NULL AND d.item_code <> 55955
    AND s.warehouse_id IN (590, 591)
    AND r.work_center_id IN (53, 40)
  GROUP BY o.order_id)
SELECT c.order_id, p.step_pairs, m.demand_rows, c.combinations,
       CAST(m.demand_qty AS DECIMAL(38,4)) AS demand_qty, CAST(c.counted_qty AS DECIMAL(38,4)) AS counted_qty
FROM combos c JOIN pairs p ON p.order_id = c.order_id JOIN dem m ON m.order_id = c.order_id
