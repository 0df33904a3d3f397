-- Orders, revenue, profit, margin and share of the month's revenue per channel and calendar month.
WITH m AS (
    SELECT channel, CAST(year(order_datetime) AS INTEGER) AS year, month, month_name, count(*) AS orders,
           sum(revenue) AS rev, sum(gross_profit) AS gp, avg(revenue) AS aov
    FROM clean_orders GROUP BY channel, year(order_datetime), month, month_name
)
SELECT channel, year, month, month_name, orders,
       CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(gp AS DECIMAL(28,2)) AS gross_profit,
       CASE WHEN rev <> 0 THEN round(100.0 * CAST(gp AS DOUBLE) / CAST(rev AS DOUBLE), 2) END AS margin_pct,
       CAST(aov AS DECIMAL(28,2)) AS avg_order_value,
       round(100.0 * CAST(rev AS DOUBLE) / sum(CAST(rev AS DOUBLE)) OVER (PARTITION BY year, month), 1)
           AS pct_of_month_revenue
FROM m
