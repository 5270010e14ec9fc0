-- Rows landed per source table: every source row, repeats included.
SELECT 'production_order' AS table_name, COUNT(*) AS rows FROM production_order
UNION ALL SELECT 'material_demand', COUNT(*) FROM material_demand
UNION ALL SELECT 'stock_item', COUNT(*) FROM stock_item
UNION ALL SELECT 'routing_step', COUNT(*) FROM routing_step
UNION ALL SELECT 'step_detail', COUNT(*) FROM step_detail
UNION ALL SELECT 'stock_movement', COUNT(*) FROM stock_movement
UNION ALL SELECT 'shipment', COUNT(*) FROM shipment
UNION ALL SELECT 'shipment_line', COUNT(*) FROM shipment_line
UNION ALL SELECT 'sales_line', COUNT(*) FROM sales_line
UNION ALL SELECT 'commercial_item', COUNT(*) FROM commercial_item
UNION ALL SELECT 'time_entry', COUNT(*) FROM time_entry
UNION ALL SELECT 'order_project', COUNT(*) FROM order_project
