-- Customers whose recorded first order date differs from the first date in their clean order history.
WITH c AS (
    SELECT DISTINCT customer_id, first_order_date FROM raw_customers
), h AS (
    SELECT customer_id, min(order_date) AS first_date FROM clean_orders
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.first_order_date AS recorded_date, h.first_date AS history_first_date,
       CAST(c.first_order_date - h.first_date AS INTEGER) AS days_off
FROM c LEFT JOIN h ON h.customer_id = c.customer_id
WHERE h.first_date IS NULL OR c.first_order_date IS DISTINCT FROM h.first_date
