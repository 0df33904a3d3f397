-- Revenue, profit and order count per event name of vendor event orders.
SELECT event_name, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(gross_profit) AS DECIMAL(28,2)) AS gross_profit, count(*) AS orders
FROM clean_orders WHERE channel = 'Vendor Event' GROUP BY event_name
