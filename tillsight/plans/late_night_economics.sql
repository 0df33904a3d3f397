-- Storefront late-night hours: profit after 21:00, nights open late, late crew labor and the shortfall.
SELECT CAST(sum(gross_profit) AS DECIMAL(28,2)) AS late_gp, CAST(count(DISTINCT order_date) AS BIGINT) AS late_nights,
       3 * 2.5 * 22.0 * count(DISTINCT order_date) AS late_labor,
       3 * 2.5 * 22.0 * count(DISTINCT order_date) - CAST(sum(gross_profit) AS DOUBLE) AS shortfall
FROM clean_orders WHERE channel = 'Storefront' AND hour >= 21
