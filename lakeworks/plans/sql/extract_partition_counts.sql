-- Extract rows per expected day of the first quarter.
WITH days AS (
  SELECT strftime(d, '%Y-%m-%d') AS dt
  FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)
)
SELECT days.dt, count(e.dt) AS row_count, count(e.dt) = 0 AS is_empty
FROM days LEFT JOIN order_extracts e ON e.dt = days.dt
GROUP BY days.dt
