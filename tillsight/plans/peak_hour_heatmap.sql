-- Orders and revenue per weekday and hour, average orders per trading day and a global peak rank.
WITH g AS (
    SELECT day_of_week_num, min(day_of_week) AS day_of_week, hour, count(*) AS orders, sum(revenue) AS rev
    FROM clean_orders GROUP BY day_of_week_num, hour
), d AS (
    SELECT day_of_week_num, count(DISTINCT order_date) AS days FROM clean_orders GROUP BY day_of_week_num
)
SELECT CAST(g.day_of_week_num AS INTEGER) AS day_of_week_num, g.day_of_week, CAST(g.hour AS INTEGER) AS hour,
       CAST(g.orders AS BIGINT) AS orders, CAST(g.rev AS DECIMAL(28,2)) AS revenue,
       round(g.orders / CAST(d.days AS DOUBLE), 2) AS avg_orders_per_day,
       CAST(rank() OVER (ORDER BY g.orders / CAST(d.days AS DOUBLE) DESC) AS INTEGER) AS peak_rank
FROM g JOIN d ON d.day_of_week_num = g.day_of_week_num
