-- Code values that miss an exact report filter only by case or surrounding blanks.
SELECT 'stock_movement.type_code' AS column_name, type_code AS raw_value, upper(trim(type_code)) AS canonical, COUNT(*) AS rows
FROM stock_movement WHERE type_code NOT IN ('REP', 'REQ', 'AJ1') AND upper(trim(type_code)) IN ('REP', 'REQ', 'AJ1') GROUP BY type_code
UNION ALL
SELECT 'shipment.status' AS column_name, status AS raw_value, upper(trim(status)) AS canonical, COUNT(*) AS rows
FROM shipment WHERE status NOT IN ('F') AND upper(trim(status)) IN ('F') GROUP BY status
UNION ALL
SELECT 'commercial_item.item_type' AS column_name, item_type AS raw_value, upper(trim(item_type)) AS canonical, COUNT(*) AS rows
FROM commercial_item WHERE item_type NOT IN ('F') AND upper(trim(item_type)) IN ('F') GROUP BY item_type
