-- Repeat rate, orders per customer and days to second order: all customers, by loyalty, by county.
WITH seg AS (
    SELECT 'All customers' AS segment, total_orders, days_to_second_order FROM clean_customers
    UNION ALL
    SELECT CASE WHEN loyalty_member THEN 'Loyalty members' ELSE 'Non-members' END,
           total_orders, days_to_second_order
    FROM clean_customers
    UNION ALL
    SELECT county || ' County', total_orders, days_to_second_order FROM clean_customers
)
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE total_orders > 1) AS BIGINT) AS repeat_customers,
       round(100.0 * count(*) FILTER (WHERE total_orders > 1) / count(*), 1) AS repeat_rate_pct,
       round(avg(total_orders), 2) AS avg_orders_per_customer,
       round(avg(days_to_second_order), 1) AS avg_days_to_second_order
FROM seg
GROUP BY segment
