-- Rows read, valid and quarantined per table; with typed sources only a null first column is quarantined.
SELECT 'production_order' AS table_name, COUNT(*) AS rows_read, COUNT(order_id) AS rows_valid, COUNT(*) - COUNT(order_id) AS rows_quarantined FROM production_order
UNION ALL
SELECT 'material_demand' AS table_name, COUNT(*) AS rows_read, COUNT(demand_id) AS rows_valid, COUNT(*) - COUNT(demand_id) AS rows_quarantined FROM material_demand
UNION ALL
SELECT 'stock_item' AS table_name, COUNT(*) AS rows_read, COUNT(stock_item_id) AS rows_valid, COUNT(*) - COUNT(stock_item_id) AS rows_quarantined FROM stock_item
UNION ALL
SELECT 'routing_step' AS table_name, COUNT(*) AS rows_read, COUNT(step_id) AS rows_valid, COUNT(*) - COUNT(step_id) AS rows_quarantined FROM routing_step
UNION ALL
SELECT 'step_detail' AS table_name, COUNT(*) AS rows_read, COUNT(detail_id) AS rows_valid, COUNT(*) - COUNT(detail_id) AS rows_quarantined FROM step_detail
UNION ALL
SELECT 'stock_movement' AS table_name, COUNT(*) AS rows_read, COUNT(movement_id) AS rows_valid, COUNT(*) - COUNT(movement_id) AS rows_quarantined FROM stock_movement
UNION ALL
SELECT 'shipment' AS table_name, COUNT(*) AS rows_read, COUNT(shipment_id) AS rows_valid, COUNT(*) - COUNT(shipment_id) AS rows_quarantined FROM shipment
UNION ALL
SELECT 'shipment_line' AS table_name, COUNT(*) AS rows_read, COUNT(shipment_id) AS rows_valid, COUNT(*) - COUNT(shipment_id) AS rows_quarantined FROM shipment_line
UNION ALL
SELECT 'sales_line' AS table_name, COUNT(*) AS rows_read, COUNT(sales_line_id) AS rows_valid, COUNT(*) - COUNT(sales_line_id) AS rows_quarantined FROM sales_line
UNION ALL
SELECT 'commercial_item' AS table_name, COUNT(*) AS rows_read, COUNT(commercial_item_id) AS rows_valid, COUNT(*) - COUNT(commercial_item_id) AS rows_quarantined FROM commercial_item
UNION ALL
SELECT 'time_entry' AS table_name, COUNT(*) AS rows_read, COUNT(entry_id) AS rows_valid, COUNT(*) - COUNT(entry_id) AS rows_quarantined FROM time_entry
UNION ALL
SELECT 'order_project' AS table_name, COUNT(*) AS rows_read, COUNT(order_id) AS rows_valid, COUNT(*) - COUNT(order_id) AS rows_quarantined FROM order_project
