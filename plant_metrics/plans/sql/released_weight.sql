-- Released weight per week: sum of the rounded instant values from Monday 00:00 to Friday 00:00.
WITH weeks AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(d + INTERVAL 4 DAY AS DATE) AS period_end
  FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) g(d)
),
inst AS (
  SELECT o.released_at AS day, CAST(ROUND(SUM(d.qty), 2) AS DECIMAL(28,2)) AS weight
  FROM production_order o
  JOIN material_demand d ON d.order_id = o.order_id
  JOIN stock_item s ON s.company_item_id = d.company_item_id
  JOIN routing_step r ON r.order_id = o.order_id
  JOIN step_detail x ON x.step_id = r.step_id
  WHERE o.released_at IS NOT NULL
    AND d.item_code IS NOT NULL AND d.item_code <> 55955
    AND s.warehouse_id IN (590, 591)
    AND r.work_center_id IN (53, 40)
  GROUP BY o.released_at
)
SELECT p.period_start, p.period_end,
       CAST(COALESCE(SUM(i.weight), 0) AS DECIMAL(28,2)) AS released_weight
FROM weeks p
LEFT JOIN inst i
  ON i.day >= CAST(p.period_start AS TIMESTAMP) AND i.day <= CAST(p.period_end AS TIMESTAMP)
GROUP BY p.period_start, p.period_end
