-- Repeated rows per source table.
SELECT 'production_order' AS table_name, (SELECT COUNT(*) FROM production_order) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, order_no, status, created_at, released_at, note FROM production_order)) AS distinct_rows,
       (SELECT COUNT(*) FROM production_order) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, order_no, status, created_at, released_at, note FROM production_order)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT order_id FROM production_order GROUP BY order_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'material_demand' AS table_name, (SELECT COUNT(*) FROM material_demand) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT demand_id, order_id, planning_item_id, company_item_id, item_code, qty FROM material_demand)) AS distinct_rows,
       (SELECT COUNT(*) FROM material_demand) - (SELECT COUNT(*) FROM (SELECT DISTINCT demand_id, order_id, planning_item_id, company_item_id, item_code, qty FROM material_demand)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT demand_id FROM material_demand GROUP BY demand_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'stock_item' AS table_name, (SELECT COUNT(*) FROM stock_item) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT stock_item_id, company_item_id, warehouse_id, item_class_id, item_code, description FROM stock_item)) AS distinct_rows,
       (SELECT COUNT(*) FROM stock_item) - (SELECT COUNT(*) FROM (SELECT DISTINCT stock_item_id, company_item_id, warehouse_id, item_class_id, item_code, description FROM stock_item)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT stock_item_id FROM stock_item GROUP BY stock_item_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'routing_step' AS table_name, (SELECT COUNT(*) FROM routing_step) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT step_id, order_id, seq, work_center_id FROM routing_step)) AS distinct_rows,
       (SELECT COUNT(*) FROM routing_step) - (SELECT COUNT(*) FROM (SELECT DISTINCT step_id, order_id, seq, work_center_id FROM routing_step)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT step_id FROM routing_step GROUP BY step_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'step_detail' AS table_name, (SELECT COUNT(*) FROM step_detail) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT detail_id, step_id, detail_kind, planned_qty FROM step_detail)) AS distinct_rows,
       (SELECT COUNT(*) FROM step_detail) - (SELECT COUNT(*) FROM (SELECT DISTINCT detail_id, step_id, detail_kind, planned_qty FROM step_detail)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT detail_id FROM step_detail GROUP BY detail_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'stock_movement' AS table_name, (SELECT COUNT(*) FROM stock_movement) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT movement_id, stock_item_id, movement_type_id, type_code, source_warehouse_id, moved_at, recorded_at, qty FROM stock_movement)) AS distinct_rows,
       (SELECT COUNT(*) FROM stock_movement) - (SELECT COUNT(*) FROM (SELECT DISTINCT movement_id, stock_item_id, movement_type_id, type_code, source_warehouse_id, moved_at, recorded_at, qty FROM stock_movement)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT movement_id FROM stock_movement GROUP BY movement_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shipment' AS table_name, (SELECT COUNT(*) FROM shipment) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT shipment_id, shipment_no, status, closed_at, remarks FROM shipment)) AS distinct_rows,
       (SELECT COUNT(*) FROM shipment) - (SELECT COUNT(*) FROM (SELECT DISTINCT shipment_id, shipment_no, status, closed_at, remarks FROM shipment)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT shipment_id FROM shipment GROUP BY shipment_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shipment_line' AS table_name, (SELECT COUNT(*) FROM shipment_line) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT shipment_id, sales_line_id FROM shipment_line)) AS distinct_rows,
       (SELECT COUNT(*) FROM shipment_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT shipment_id, sales_line_id FROM shipment_line)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT shipment_id FROM shipment_line GROUP BY shipment_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'sales_line' AS table_name, (SELECT COUNT(*) FROM sales_line) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT sales_line_id, sales_order_no, commercial_item_id, qty, net_weight FROM sales_line)) AS distinct_rows,
       (SELECT COUNT(*) FROM sales_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT sales_line_id, sales_order_no, commercial_item_id, qty, net_weight FROM sales_line)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT sales_line_id FROM sales_line GROUP BY sales_line_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'commercial_item' AS table_name, (SELECT COUNT(*) FROM commercial_item) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT commercial_item_id, company_item_id, item_type, description FROM commercial_item)) AS distinct_rows,
       (SELECT COUNT(*) FROM commercial_item) - (SELECT COUNT(*) FROM (SELECT DISTINCT commercial_item_id, company_item_id, item_type, description FROM commercial_item)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT commercial_item_id FROM commercial_item GROUP BY commercial_item_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'time_entry' AS table_name, (SELECT COUNT(*) FROM time_entry) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT entry_id, step_id, logged_at, recorded_at, minutes FROM time_entry)) AS distinct_rows,
       (SELECT COUNT(*) FROM time_entry) - (SELECT COUNT(*) FROM (SELECT DISTINCT entry_id, step_id, logged_at, recorded_at, minutes FROM time_entry)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT entry_id FROM time_entry GROUP BY entry_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_project' AS table_name, (SELECT COUNT(*) FROM order_project) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, employee_id, project_code FROM order_project)) AS distinct_rows,
       (SELECT COUNT(*) FROM order_project) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, employee_id, project_code FROM order_project)) AS repeated,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_project GROUP BY order_id HAVING COUNT(*) > 1)) AS repeated_keys
