-- Orders waiting at each work centre on every Friday: each order's first step that no work has reached by then.
WITH fridays AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2023-01-06', TIMESTAMP '2027-01-01', INTERVAL 7 DAY) g(d)
),
begun AS (
  SELECT r.order_id, r.seq, r.step_id, r.work_center_id, MIN(CAST(e.logged_at AS DATE)) AS since
  FROM routing_step r LEFT JOIN time_entry e ON e.step_id = r.step_id
  WHERE r.order_id IS NOT NULL GROUP BY ALL
),
reached AS (
  SELECT order_id, seq, step_id, work_center_id,
         MIN(since) OVER (PARTITION BY order_id ORDER BY seq DESC, step_id DESC) AS since
  FROM begun
),
waiting AS (
  SELECT f.day, o.order_id, arg_min(COALESCE(r.work_center_id, -1), (r.seq, r.step_id)) AS center
  FROM fridays f
  JOIN production_order o ON CAST(o.released_at AS DATE) <= f.day
  JOIN reached r ON r.order_id = o.order_id AND (r.since IS NULL OR r.since > f.day)
  GROUP BY f.day, o.order_id
),
demand AS (
  SELECT order_id, SUM(qty) AS weight FROM material_demand
  WHERE item_code IS NOT NULL AND item_code <> 55955
    AND company_item_id IN (SELECT company_item_id FROM stock_item WHERE warehouse_id IN (590, 591))
  GROUP BY order_id
),
booked AS (
  SELECT r.order_id, CAST(e.logged_at AS DATE) AS day, SUM(e.minutes) AS minutes
  FROM time_entry e JOIN routing_step r ON r.step_id = e.step_id GROUP BY ALL
),
hours AS (
  SELECT w.day, w.center, COALESCE(SUM(b.minutes), 0) AS m
  FROM waiting w LEFT JOIN booked b ON b.order_id = w.order_id AND b.day <= w.day
  GROUP BY ALL
),
weights AS (
  SELECT w.day, w.center, COUNT(*) AS orders, COALESCE(SUM(d.weight), 0) AS weight
  FROM waiting w LEFT JOIN demand d ON d.order_id = w.order_id
  GROUP BY ALL
)
SELECT w.day, NULLIF(w.center, -1) AS work_center_id, w.orders, CAST(ROUND(w.weight, 2) AS DECIMAL(28,2)) AS weight,
       -- Whole hundredths of an hour from ten-thousandths of a minute, halves away from zero.
       CAST(SIGN(h.m) * ((CAST(ABS(h.m) * 10000 AS HUGEINT) + 3000) // 6000) AS DECIMAL(18,0)) * 0.01 AS hours
FROM weights w JOIN hours h ON h.day = w.day AND h.center = w.center
