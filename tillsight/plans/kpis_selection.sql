-- Headline figures over all clean orders: revenue, profit, margin, orders, order value, prep, discounts, repeat rate.
WITH c AS (
    SELECT customer_id, count(*) AS k FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), t AS (
    SELECT count(*) AS tracked, count(*) FILTER (WHERE k > 1) AS rep FROM c
), o AS (
    SELECT sum(revenue) AS rev, sum(gross_profit) AS gp, count(*) AS orders, avg(prep_time_minutes) AS prep,
           sum(discount_amount) AS disc
    FROM clean_orders
)
SELECT CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(gp AS DECIMAL(28,2)) AS gross_profit, CAST(orders AS BIGINT) AS orders,
       100.0 * CAST(gp AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS margin_pct,
       CAST(rev AS DOUBLE) / NULLIF(orders, 0) AS aov, prep AS avg_prep, CAST(disc AS DECIMAL(28,2)) AS discounts,
       CAST(tracked AS BIGINT) AS tracked_customers, 100.0 * rep / NULLIF(tracked, 0) AS repeat_rate_pct
FROM o CROSS JOIN t
