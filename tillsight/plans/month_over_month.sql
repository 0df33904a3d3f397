-- Monthly orders, revenue and profit with previous month, growth, year-to-date and 3-month average.
WITH m AS (
    SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS orders,
           sum(revenue) AS rev, sum(gross_profit) AS gp
    FROM clean_orders GROUP BY 1, 2
), w AS (
    SELECT *, lag(rev) OVER (ORDER BY year, month) AS prev,
           sum(rev) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
           avg(rev) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll
    FROM m
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, strftime(make_date(year, month, 1), '%b') AS month_name,
       CAST(orders AS BIGINT) AS orders, CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(gp AS DECIMAL(28,2)) AS gross_profit,
       CAST(prev AS DECIMAL(28,2)) AS prev_month_revenue,
       round(100.0 * CAST(rev - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0), 1) AS mom_growth_pct,
       CAST(ytd AS DECIMAL(28,2)) AS ytd_revenue, CAST(roll AS DECIMAL(28,2)) AS rolling_3mo_avg_revenue
FROM w
