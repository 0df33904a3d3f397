-- Least-squares line of each event-day total over booked attendance.
WITH per_day AS (
  SELECT a.booked_attendance AS x, count(*) AS orders, sum(o.revenue) AS revenue, sum(o.gross_profit) AS gross_profit
  FROM clean_orders o JOIN (SELECT DISTINCT * FROM event_attendance) a ON a.event_name = o.event_name AND a.event_date = o.order_date
  WHERE o.channel = 'Vendor Event' GROUP BY a.event_name, a.event_date, a.booked_attendance),
points AS (
  SELECT 'orders' AS measure, x, orders::DOUBLE AS y FROM per_day
  UNION ALL SELECT 'revenue', x, revenue::DOUBLE FROM per_day
  UNION ALL SELECT 'gross_profit', x, gross_profit::DOUBLE FROM per_day)
SELECT measure, count(*) AS event_days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       corr(y, x) ^ 2 AS r_squared, regr_slope(y, x) * avg(x) / avg(y) AS elasticity
FROM points GROUP BY measure
