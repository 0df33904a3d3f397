-- Customers with one order, 21 to 45 days before the last day of sales.
WITH one_order AS (
  SELECT customer_id, min(order_date) AS day, min(channel) AS channel, min(revenue) AS revenue
  FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1),
aged AS (SELECT *, date_diff('day', day, (SELECT max(order_date) FROM clean_orders)) AS age FROM one_order)
SELECT c.customer_id, day AS first_order_date, age::INT AS days_since, (45 - age)::INT AS days_left,
       channel, revenue, c.loyalty_member, c.county
FROM aged JOIN clean_customers c ON c.customer_id = aged.customer_id
WHERE age BETWEEN 21 AND 45
