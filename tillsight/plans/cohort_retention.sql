-- Share of each first-order-month cohort of clean customers that orders again n months later.
WITH c AS (
    SELECT customer_id, first_order_month, year(first_order_date) * 12 + month(first_order_date) AS m0
    FROM clean_customers
), act AS (
    SELECT DISTINCT c.customer_id, c.first_order_month,
           year(o.order_date) * 12 + month(o.order_date) - c.m0 AS months_since_first
    FROM clean_orders o JOIN c ON c.customer_id = o.customer_id
), size AS (
    SELECT first_order_month, count(*) AS cohort_size FROM c GROUP BY first_order_month
)
SELECT a.first_order_month AS cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.months_since_first AS INTEGER) AS months_since_first,
       CAST(count(*) AS BIGINT) AS active_customers,
       round(100.0 * count(*) / s.cohort_size, 1) AS retention_pct
FROM act a JOIN size s ON s.first_order_month = a.first_order_month
GROUP BY a.first_order_month, s.cohort_size, a.months_since_first
