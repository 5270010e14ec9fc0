-- Null profile of every declared source column.
SELECT 'production_order' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS nulls FROM production_order
UNION ALL
SELECT 'production_order' AS table_name, 'order_no' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(order_no) AS nulls FROM production_order
UNION ALL
SELECT 'production_order' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(status) AS nulls FROM production_order
UNION ALL
SELECT 'production_order' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(created_at) AS nulls FROM production_order
UNION ALL
SELECT 'production_order' AS table_name, 'released_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(released_at) AS nulls FROM production_order
UNION ALL
SELECT 'production_order' AS table_name, 'note' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(note) AS nulls FROM production_order
UNION ALL
SELECT 'material_demand' AS table_name, 'demand_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(demand_id) AS nulls FROM material_demand
UNION ALL
SELECT 'material_demand' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS nulls FROM material_demand
UNION ALL
SELECT 'material_demand' AS table_name, 'planning_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(planning_item_id) AS nulls FROM material_demand
UNION ALL
SELECT 'material_demand' AS table_name, 'company_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(company_item_id) AS nulls FROM material_demand
UNION ALL
SELECT 'material_demand' AS table_name, 'item_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_code) AS nulls FROM material_demand
UNION ALL
SELECT 'material_demand' AS table_name, 'qty' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(qty) AS nulls FROM material_demand
UNION ALL
SELECT 'stock_item' AS table_name, 'stock_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(stock_item_id) AS nulls FROM stock_item
UNION ALL
SELECT 'stock_item' AS table_name, 'company_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(company_item_id) AS nulls FROM stock_item
UNION ALL
SELECT 'stock_item' AS table_name, 'warehouse_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(warehouse_id) AS nulls FROM stock_item
UNION ALL
SELECT 'stock_item' AS table_name, 'item_class_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_class_id) AS nulls FROM stock_item
UNION ALL
SELECT 'stock_item' AS table_name, 'item_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_code) AS nulls FROM stock_item
UNION ALL
SELECT 'stock_item' AS table_name, 'description' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(description) AS nulls FROM stock_item
UNION ALL
SELECT 'routing_step' AS table_name, 'step_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(step_id) AS nulls FROM routing_step
UNION ALL
SELECT 'routing_step' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS nulls FROM routing_step
UNION ALL
SELECT 'routing_step' AS table_name, 'seq' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(seq) AS nulls FROM routing_step
UNION ALL
SELECT 'routing_step' AS table_name, 'work_center_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(work_center_id) AS nulls FROM routing_step
UNION ALL
SELECT 'step_detail' AS table_name, 'detail_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(detail_id) AS nulls FROM step_detail
UNION ALL
SELECT 'step_detail' AS table_name, 'step_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(step_id) AS nulls FROM step_detail
UNION ALL
SELECT 'step_detail' AS table_name, 'detail_kind' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(detail_kind) AS nulls FROM step_detail
UNION ALL
SELECT 'step_detail' AS table_name, 'planned_qty' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(planned_qty) AS nulls FROM step_detail
UNION ALL
SELECT 'stock_movement' AS table_name, 'movement_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(movement_id) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'stock_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(stock_item_id) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'movement_type_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(movement_type_id) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'type_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(type_code) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'source_warehouse_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(source_warehouse_id) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'moved_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(moved_at) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'recorded_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(recorded_at) AS nulls FROM stock_movement
UNION ALL
SELECT 'stock_movement' AS table_name, 'qty' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(qty) AS nulls FROM stock_movement
UNION ALL
SELECT 'shipment' AS table_name, 'shipment_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(shipment_id) AS nulls FROM shipment
UNION ALL
SELECT 'shipment' AS table_name, 'shipment_no' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(shipment_no) AS nulls FROM shipment
UNION ALL
SELECT 'shipment' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(status) AS nulls FROM shipment
UNION ALL
SELECT 'shipment' AS table_name, 'closed_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(closed_at) AS nulls FROM shipment
UNION ALL
SELECT 'shipment' AS table_name, 'remarks' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(remarks) AS nulls FROM shipment
UNION ALL
SELECT 'shipment_line' AS table_name, 'shipment_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(shipment_id) AS nulls FROM shipment_line
UNION ALL
SELECT 'shipment_line' AS table_name, 'sales_line_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(sales_line_id) AS nulls FROM shipment_line
UNION ALL
SELECT 'sales_line' AS table_name, 'sales_line_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(sales_line_id) AS nulls FROM sales_line
UNION ALL
SELECT 'sales_line' AS table_name, 'sales_order_no' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(sales_order_no) AS nulls FROM sales_line
UNION ALL
SELECT 'sales_line' AS table_name, 'commercial_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(commercial_item_id) AS nulls FROM sales_line
UNION ALL
SELECT 'sales_line' AS table_name, 'qty' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(qty) AS nulls FROM sales_line
UNION ALL
SELECT 'sales_line' AS table_name, 'net_weight' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(net_weight) AS nulls FROM sales_line
UNION ALL
SELECT 'commercial_item' AS table_name, 'commercial_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(commercial_item_id) AS nulls FROM commercial_item
UNION ALL
SELECT 'commercial_item' AS table_name, 'company_item_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(company_item_id) AS nulls FROM commercial_item
UNION ALL
SELECT 'commercial_item' AS table_name, 'item_type' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_type) AS nulls FROM commercial_item
UNION ALL
SELECT 'commercial_item' AS table_name, 'description' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(description) AS nulls FROM commercial_item
UNION ALL
SELECT 'time_entry' AS table_name, 'entry_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(entry_id) AS nulls FROM time_entry
UNION ALL
SELECT 'time_entry' AS table_name, 'step_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(step_id) AS nulls FROM time_entry
UNION ALL
SELECT 'time_entry' AS table_name, 'logged_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(logged_at) AS nulls FROM time_entry
UNION ALL
SELECT 'time_entry' AS table_name, 'recorded_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(recorded_at) AS nulls FROM time_entry
UNION ALL
SELECT 'time_entry' AS table_name, 'minutes' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(minutes) AS nulls FROM time_entry
UNION ALL
SELECT 'order_project' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS nulls FROM order_project
UNION ALL
SELECT 'order_project' AS table_name, 'employee_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(employee_id) AS nulls FROM order_project
UNION ALL
SELECT 'order_project' AS table_name, 'project_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(project_code) AS nulls FROM order_project
