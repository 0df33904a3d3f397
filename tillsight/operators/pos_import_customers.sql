-- Customers of the imported orders: first order date, earliest non-null ZIP text and loyalty text.
WITH kept AS (
    SELECT *, try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') AS ts, TRY_CAST(line_no AS BIGINT) AS ln
    FROM pos_export
    WHERE try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), orders AS (
    SELECT order_id, min(ts) AS t0,
           first(customer_id ORDER BY ts, ln) FILTER (WHERE customer_id IS NOT NULL) AS customer_id
    FROM kept GROUP BY order_id
), firsts AS (
    SELECT customer_id, CAST(min(t0) AS DATE) AS first_order_date
    FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), attrs AS (
    SELECT o.customer_id,
           first(k.zip_code ORDER BY k.ts, k.order_id, k.ln) FILTER (WHERE k.zip_code IS NOT NULL) AS zip_code,
           first(k.loyalty_member ORDER BY k.ts, k.order_id, k.ln)
               FILTER (WHERE k.loyalty_member IS NOT NULL) AS loyalty
    FROM kept k JOIN orders o ON o.order_id = k.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
)
SELECT f.customer_id, f.first_order_date, a.zip_code,
       COALESCE(lower(a.loyalty) IN ('true', '1', 'yes', 'y'), false)
           AS loyalty_member
FROM firsts f LEFT JOIN attrs a ON a.customer_id = f.customer_id
