-- Orders, revenue, profit and order value per weekday over all clean orders, all seven days shown.
WITH d AS (
    SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                          (5, 'Saturday'), (6, 'Sunday')) AS t(day_of_week_num, day_of_week)
), g AS (
    SELECT day_of_week_num, count(*) AS orders, sum(revenue) AS rev, sum(gross_profit) AS gp
    FROM clean_orders GROUP BY day_of_week_num
)
SELECT CAST(d.day_of_week_num AS INTEGER) AS day_of_week_num, d.day_of_week,
       CAST(coalesce(g.orders, 0) AS BIGINT) AS orders, CAST(coalesce(g.rev, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(g.gp, 0) AS DECIMAL(28,2)) AS gross_profit, CAST(g.rev AS DOUBLE) / g.orders AS aov
FROM d LEFT JOIN g ON g.day_of_week_num = d.day_of_week_num
