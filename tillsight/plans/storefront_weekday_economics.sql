-- Mean storefront daily profit per weekday against a 660-dollar crew day, with one-fewer-crew savings.
WITH d AS (
    SELECT order_date, min(day_of_week_num) AS day_of_week_num, sum(gross_profit) AS gp
    FROM clean_orders WHERE channel = 'Storefront' GROUP BY order_date
), s AS (
    SELECT count(*) FILTER (WHERE day_of_week_num IN (1, 2)) AS mid, count(*) FILTER (WHERE day_of_week_num = 3) AS thu
    FROM d
)
SELECT CAST(day_of_week_num AS INTEGER) AS day_of_week_num, CAST(count(*) AS BIGINT) AS days,
       avg(CAST(gp AS DOUBLE)) AS mean_gp, avg(CAST(gp AS DOUBLE)) - 660.0 AS gap_to_crew_cost,
       CAST(220 * min(s.mid) AS BIGINT) AS midweek_savings, CAST(220 * min(s.thu) AS BIGINT) AS thursday_extra
FROM d CROSS JOIN s GROUP BY day_of_week_num
