-- Average daily orders, revenue and profit per weekday within each channel, ranked and indexed.
WITH d AS (
    SELECT channel, order_date, min(day_of_week_num) AS day_of_week_num, min(day_of_week) AS day_of_week,
           count(*) AS orders, sum(revenue) AS rev, sum(gross_profit) AS gp
    FROM clean_orders GROUP BY channel, order_date
), w AS (
    SELECT channel, day_of_week_num, min(day_of_week) AS day_of_week, count(*) AS days_operated,
           round(avg(orders), 1) AS avg_orders_per_day,
           CAST(sum(rev) / count(*) AS DECIMAL(28,2)) AS avg_revenue_per_day,
           CAST(sum(gp) / count(*) AS DECIMAL(28,2)) AS avg_gross_profit_per_day
    FROM d GROUP BY channel, day_of_week_num
)
SELECT channel, day_of_week_num, day_of_week, days_operated, avg_orders_per_day, avg_revenue_per_day,
       avg_gross_profit_per_day,
       CAST(rank() OVER (PARTITION BY channel ORDER BY avg_revenue_per_day DESC) AS INTEGER) AS rank_within_channel,
       round(CAST(avg_revenue_per_day AS DOUBLE)
             / avg(CAST(avg_revenue_per_day AS DOUBLE)) OVER (PARTITION BY channel), 2) AS index_vs_channel_avg
FROM w
