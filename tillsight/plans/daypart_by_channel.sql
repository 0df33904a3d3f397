-- Orders, revenue, profit, margin, prep and share of channel revenue per daypart within each channel.
WITH g AS (
    SELECT channel, daypart, count(*) AS orders, sum(revenue) AS rev, sum(gross_profit) AS gp,
           avg(prep_time_minutes) AS prep
    FROM clean_orders GROUP BY channel, daypart
)
SELECT channel, daypart, CAST(orders AS BIGINT) AS orders, CAST(rev AS DECIMAL(28,2)) AS revenue,
       CAST(gp AS DECIMAL(28,2)) AS gross_profit,
       round(100.0 * CAST(gp AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0), 1) AS margin_pct,
       round(prep, 1) AS avg_prep_min,
       round(100.0 * CAST(rev AS DOUBLE) / NULLIF(sum(CAST(rev AS DOUBLE)) OVER (PARTITION BY channel), 0), 1)
           AS pct_of_channel_revenue,
       CAST(rank() OVER (PARTITION BY channel ORDER BY rev DESC) AS INTEGER) AS revenue_rank_in_channel
FROM g
