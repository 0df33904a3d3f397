-- Revenue, profit and orders per channel with share of the total, over all months.
WITH ch AS (
    SELECT * FROM (VALUES ('Storefront'), ('Night Market'), ('Vendor Event')) AS t(channel)
), g AS (
    SELECT channel, sum(revenue) AS rev, sum(gross_profit) AS gp, count(*) AS orders FROM clean_orders GROUP BY channel
), j AS (
    SELECT ch.channel, coalesce(g.rev, 0) AS rev, coalesce(g.gp, 0) AS gp, coalesce(g.orders, 0) AS orders
    FROM ch LEFT JOIN g ON g.channel = ch.channel
)
SELECT channel, CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(gp AS DECIMAL(28,2)) AS gross_profit,
       CAST(orders AS BIGINT) AS orders,
       100.0 * CAST(rev AS DOUBLE) / NULLIF(sum(CAST(rev AS DOUBLE)) OVER (), 0) AS share_pct
FROM j
