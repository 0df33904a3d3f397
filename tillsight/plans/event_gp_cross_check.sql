-- Event gross profit from orders against the profit the attendance scenarios start from.
WITH s AS (
    SELECT event_name, sum(gross_profit) AS gp FROM clean_orders
    WHERE channel = 'Vendor Event' AND event_name IS NOT NULL GROUP BY event_name
), j AS (
    SELECT s.event_name, CAST(s.gp AS DECIMAL(28,2)) AS gp_orders,
           (CAST(s.gp AS DOUBLE) - e.booth_fee - e.staff_count * e.event_days * 10.0 * 22.0)
               + e.booth_fee + e.staff_count * e.event_days * 10.0 * 22.0 AS gp_scenario
    FROM s JOIN clean_events e ON e.event_name = s.event_name
)
SELECT event_name, gp_orders, gp_scenario, abs(CAST(gp_orders AS DOUBLE) - gp_scenario) AS delta,
       abs(CAST(gp_orders AS DOUBLE) - gp_scenario) <= 1.00 AS agrees
FROM j
