-- Loyalty headline numbers of members and non-members over clean customers.
WITH g AS (
    SELECT loyalty_member, count(*) AS customers, count(*) FILTER (WHERE total_orders > 1) / CAST(count(*) AS DOUBLE) AS repeat_rate,
           sum(total_revenue) AS revenue
    FROM clean_customers GROUP BY loyalty_member
), a AS (
    SELECT sum(total_revenue) AS all_rev, avg(days_to_second_order) AS mean_days FROM clean_customers
)
SELECT g.loyalty_member, CAST(g.customers AS BIGINT) AS customers, g.repeat_rate, CAST(g.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(g.revenue AS DOUBLE) / g.customers AS revenue_per_customer,
       CAST(g.revenue AS DOUBLE) / NULLIF(CAST(a.all_rev AS DOUBLE), 0) AS revenue_share, a.mean_days AS mean_days_to_second
FROM g CROSS JOIN a
