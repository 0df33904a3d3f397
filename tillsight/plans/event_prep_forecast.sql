-- Booked event days to come, by hour: orders in proportion to attendance, prep time of similarly busy hours.
WITH booked AS (SELECT DISTINCT * FROM event_attendance),
slots AS (
  SELECT b.event_name, b.event_date, o.hour, b.booked_attendance, count(*) AS n, sum(o.prep_time_minutes) AS prep, count(o.prep_time_minutes) AS timed
  FROM clean_orders o JOIN booked b ON b.event_name = o.event_name AND b.event_date = o.order_date
  WHERE o.channel = 'Vendor Event' GROUP BY ALL),
bands(band, above, most) AS (VALUES (1, -1, 10), (2, 10, 20), (3, 20, 40), (4, 40, 60), (5, 60, 1e18)),
speeds AS (SELECT band, sum(prep) / sum(timed) AS prep_min FROM slots JOIN bands ON n > above AND n <= most WHERE timed > 0 GROUP BY band),
guests AS (SELECT sum(booked_attendance) AS total FROM (SELECT DISTINCT event_name, event_date, booked_attendance FROM slots)),
forecast AS (
  SELECT b.event_name, b.event_date, h.hour::INT AS hour, b.booked_attendance, b.booked_attendance * h.n::DOUBLE / nullif(g.total, 0) AS expected_orders
  FROM booked b, (SELECT hour, sum(n) AS n FROM slots GROUP BY hour) h, guests g
  WHERE b.event_date > (SELECT max(order_date) FROM clean_orders))
SELECT f.*, (SELECT arg_min(s.prep_min, CASE WHEN s.band <= d.band THEN d.band - s.band ELSE 10 + s.band END) FROM speeds s) AS expected_prep_min
FROM forecast f LEFT JOIN bands d ON f.expected_orders > d.above AND f.expected_orders <= d.most
