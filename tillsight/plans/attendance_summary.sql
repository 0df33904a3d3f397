-- Per attendance change: events that lose money (rounded net below zero) and events needing review.
WITH s AS (
    SELECT event_name, sum(gross_profit) AS gp FROM clean_orders
    WHERE channel = 'Vendor Event' AND event_name IS NOT NULL GROUP BY event_name
), g AS (
    SELECT change, CAST(s.gp AS DOUBLE) * (1 + change / 100.0) - e.booth_fee - e.staff_count * e.event_days * 10.0 * 22.0 AS net,
           e.booth_fee + e.staff_count * e.event_days * 10.0 * 22.0 AS cost
    FROM s JOIN clean_events e ON e.event_name = s.event_name
    CROSS JOIN (VALUES (-30), (-20), (-10), (0), (10), (20)) AS t(change)
)
SELECT CAST(change AS INTEGER) AS attendance_change_pct,
       CAST(count(*) FILTER (WHERE round(net) < 0) AS BIGINT) AS events_losing_money,
       CAST(count(*) FILTER (WHERE net / cost < 1) AS BIGINT) AS events_needing_review
FROM g GROUP BY change
