-- Each sold event's net profit, return and verdict if attendance had been 30% lower to 20% higher.
WITH s AS (
    SELECT event_name, sum(gross_profit) AS gp FROM clean_orders
    WHERE channel = 'Vendor Event' AND event_name IS NOT NULL GROUP BY event_name
), e AS (
    SELECT e.event_name, CAST(s.gp AS DOUBLE) AS gp, e.booth_fee, e.staff_count * e.event_days * 10.0 * 22.0 AS staff_cost
    FROM s JOIN clean_events e ON e.event_name = s.event_name
), g AS (
    SELECT change, e.*, e.gp * (1 + change / 100.0) - e.booth_fee - e.staff_cost AS net
    FROM e CROSS JOIN (VALUES (-30), (-20), (-10), (0), (10), (20)) AS t(change)
)
SELECT CAST(change AS INTEGER) AS attendance_change_pct, event_name, CAST(round(net) AS BIGINT) AS net_profit,
       CAST(round(100.0 * net / (booth_fee + staff_cost)) AS BIGINT) AS roi_pct,
       CASE WHEN net / (booth_fee + staff_cost) >= 3 THEN 'KEEP - priority'
            WHEN net / (booth_fee + staff_cost) >= 1 THEN 'KEEP' ELSE 'REVIEW / DROP' END AS verdict
FROM g
