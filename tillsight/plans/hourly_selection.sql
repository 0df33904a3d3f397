-- Orders, revenue and mean prep per hour of day over all clean orders; hours 11-23 always shown.
WITH h AS (
    SELECT * FROM range(11, 24) AS t(hour)
    UNION
    SELECT DISTINCT hour FROM clean_orders
), g AS (
    SELECT hour, count(*) AS orders, sum(revenue) AS rev, avg(prep_time_minutes) AS prep FROM clean_orders GROUP BY hour
)
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(g.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(g.rev, 0) AS DECIMAL(28,2)) AS revenue, g.prep AS avg_prep
FROM h LEFT JOIN g ON g.hour = h.hour
