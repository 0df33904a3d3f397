-- Monthly revenue, profit and orders over all channels, every month from the first to the last shown.
WITH span AS (
    SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi FROM clean_orders
), months AS (
    SELECT strftime(m, '%Y-%m') AS year_month
    FROM span, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m)
), g AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(revenue) AS rev, sum(gross_profit) AS gp, count(*) AS orders
    FROM clean_orders GROUP BY 1
)
SELECT months.year_month, CAST(coalesce(g.rev, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(g.gp, 0) AS DECIMAL(28,2)) AS gross_profit, CAST(coalesce(g.orders, 0) AS BIGINT) AS orders
FROM months LEFT JOIN g ON g.year_month = months.year_month
