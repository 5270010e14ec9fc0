-- Child rows whose reference finds no parent row, per reference the reports join on.
SELECT 'stock_movement.stock_item_id->stock_item.stock_item_id' AS reference, COUNT(stock_item_id) AS child_rows,
       COUNT(*) FILTER (WHERE stock_item_id IS NOT NULL AND stock_item_id NOT IN (SELECT stock_item_id FROM stock_item WHERE stock_item_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE stock_item_id IS NULL) AS null_refs
FROM stock_movement
UNION ALL
SELECT 'material_demand.order_id->production_order.order_id' AS reference, COUNT(order_id) AS child_rows,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM production_order WHERE order_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_refs
FROM material_demand
UNION ALL
SELECT 'material_demand.company_item_id->stock_item.company_item_id' AS reference, COUNT(company_item_id) AS child_rows,
       COUNT(*) FILTER (WHERE company_item_id IS NOT NULL AND company_item_id NOT IN (SELECT company_item_id FROM stock_item WHERE company_item_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE company_item_id IS NULL) AS null_refs
FROM material_demand
UNION ALL
SELECT 'routing_step.order_id->production_order.order_id' AS reference, COUNT(order_id) AS child_rows,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM production_order WHERE order_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_refs
FROM routing_step
UNION ALL
SELECT 'step_detail.step_id->routing_step.step_id' AS reference, COUNT(step_id) AS child_rows,
       COUNT(*) FILTER (WHERE step_id IS NOT NULL AND step_id NOT IN (SELECT step_id FROM routing_step WHERE step_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE step_id IS NULL) AS null_refs
FROM step_detail
UNION ALL
SELECT 'time_entry.step_id->routing_step.step_id' AS reference, COUNT(step_id) AS child_rows,
       COUNT(*) FILTER (WHERE step_id IS NOT NULL AND step_id NOT IN (SELECT step_id FROM routing_step WHERE step_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE step_id IS NULL) AS null_refs
FROM time_entry
UNION ALL
SELECT 'shipment_line.shipment_id->shipment.shipment_id' AS reference, COUNT(shipment_id) AS child_rows,
       COUNT(*) FILTER (WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM shipment WHERE shipment_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE shipment_id IS NULL) AS null_refs
FROM shipment_line
UNION ALL
SELECT 'shipment_line.sales_line_id->sales_line.sales_line_id' AS reference, COUNT(sales_line_id) AS child_rows,
       COUNT(*) FILTER (WHERE sales_line_id IS NOT NULL AND sales_line_id NOT IN (SELECT sales_line_id FROM sales_line WHERE sales_line_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE sales_line_id IS NULL) AS null_refs
FROM shipment_line
UNION ALL
SELECT 'sales_line.commercial_item_id->commercial_item.commercial_item_id' AS reference, COUNT(commercial_item_id) AS child_rows,
       COUNT(*) FILTER (WHERE commercial_item_id IS NOT NULL AND commercial_item_id NOT IN (SELECT commercial_item_id FROM commercial_item WHERE commercial_item_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE commercial_item_id IS NULL) AS null_refs
FROM sales_line
UNION ALL
SELECT 'order_project.order_id->production_order.order_id' AS reference, COUNT(order_id) AS child_rows,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM production_order WHERE order_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_refs
FROM order_project
