-- Revenue per month with one column per channel.
SELECT strftime(order_date, '%Y-%m') AS year_month, min(month_name) AS month_name,
       CAST(sum(revenue) FILTER (WHERE channel = 'Storefront') AS DECIMAL(28,2)) AS storefront,
       CAST(sum(revenue) FILTER (WHERE channel = 'Night Market') AS DECIMAL(28,2)) AS night_market,
       CAST(sum(revenue) FILTER (WHERE channel = 'Vendor Event') AS DECIMAL(28,2)) AS vendor_event,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total
FROM clean_orders GROUP BY 1
