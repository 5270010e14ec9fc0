-- Orders linked more than once to the same employee, and their distinct project codes.
SELECT order_id, employee_id, COUNT(*) AS links, COUNT(DISTINCT project_code) AS project_codes
FROM order_project GROUP BY order_id, employee_id HAVING COUNT(*) > 1
