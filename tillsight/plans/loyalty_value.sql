-- Value of loyalty members, known non-members and walk-up orders.
WITH s AS (
    SELECT CASE WHEN customer_id IS NULL THEN 'Walk-up (no customer id)'
                WHEN loyalty_member THEN 'Loyalty member' ELSE 'Known non-member' END AS segment,
           customer_id, revenue, gross_profit, discount_amount
    FROM clean_orders
), g AS (
    SELECT segment, count(DISTINCT customer_id) AS cust, count(*) AS orders, avg(revenue) AS aov,
           count(*) FILTER (WHERE discount_amount > 0) AS disc, sum(revenue) AS rev, sum(gross_profit) AS gp
    FROM s GROUP BY segment
)
SELECT segment,
       CAST(CASE WHEN segment <> 'Walk-up (no customer id)' THEN cust END AS BIGINT) AS customers,
       CAST(orders AS BIGINT) AS orders,
       CASE WHEN segment <> 'Walk-up (no customer id)' THEN round(orders / CAST(cust AS DOUBLE), 2) END
           AS orders_per_customer,
       CAST(aov AS DECIMAL(28,2)) AS avg_order_value,
       round(100.0 * disc / orders, 1) AS pct_orders_discounted,
       CAST(CASE WHEN segment <> 'Walk-up (no customer id)' THEN rev / cust END AS DECIMAL(28,2))
           AS revenue_per_customer,
       CAST(CASE WHEN segment <> 'Walk-up (no customer id)' THEN gp / cust END AS DECIMAL(28,2))
           AS gross_profit_per_customer
FROM g
