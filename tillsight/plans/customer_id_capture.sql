-- Share of each channel's orders that carry a customer id.
SELECT channel, count(*) AS orders, count(customer_id) AS with_customer,
       count(customer_id) / count(*) AS capture_rate
FROM clean_orders GROUP BY channel
