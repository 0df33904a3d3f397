-- Event kitchen load: prep in the busiest and quietest hour buckets and the busiest bucket's share of orders.
WITH p AS (
    SELECT prep_time_minutes AS prep, count(*) OVER (PARTITION BY order_date, channel, hour) AS volume
    FROM clean_orders WHERE prep_time_minutes IS NOT NULL AND channel = 'Vendor Event'
), b AS (
    SELECT CASE WHEN volume <= 10 THEN 1 WHEN volume <= 20 THEN 2 WHEN volume <= 40 THEN 3
                WHEN volume <= 60 THEN 4 ELSE 5 END AS bucket, prep
    FROM p
), g AS (
    SELECT bucket, count(*) AS orders, round(avg(prep), 1) AS prep,
           round(100.0 * count(*) FILTER (WHERE prep > 15) / count(*), 1) AS over15
    FROM b GROUP BY bucket
)
SELECT (SELECT prep FROM g WHERE bucket = 5) AS prep_busy, (SELECT prep FROM g WHERE bucket = 1) AS prep_quiet,
       (SELECT over15 FROM g WHERE bucket = 5) AS pct_over_15_busy,
       (SELECT orders FROM g WHERE bucket = 5) / CAST((SELECT sum(orders) FROM g) AS DOUBLE) AS busy_order_share
