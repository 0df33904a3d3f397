-- Gross profit of each storefront trading day, with the part earned from 21:00 on.
SELECT order_date, min(day_of_week_num) AS day_of_week_num, min(day_of_week) AS day_of_week, count(*) AS orders,
       CAST(sum(gross_profit) AS DECIMAL(28,2)) AS gross_profit,
       CAST(COALESCE(sum(gross_profit) FILTER (WHERE hour >= 21), 0) AS DECIMAL(28,2)) AS late_gp
FROM clean_orders WHERE channel = 'Storefront' GROUP BY order_date
