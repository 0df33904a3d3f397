-- Staffing and event figures recomputed at the default wage (22) and attendance change (0).
WITH p AS (
    SELECT 22.0 AS w, 0.0 AS a
), d AS (
    SELECT order_date, min(day_of_week_num) AS dow, sum(gross_profit) AS gp,
           sum(gross_profit) FILTER (WHERE hour >= 21) AS late_gp, count(*) FILTER (WHERE hour >= 21) AS late_orders
    FROM clean_orders WHERE channel = 'Storefront' GROUP BY order_date
), b AS (
    SELECT count(*) AS days, CAST(sum(gp) AS DOUBLE) AS gp, count(*) FILTER (WHERE dow IN (1, 2)) AS tw_days,
           count(*) FILTER (WHERE dow IN (4, 5)) AS fri_sat, CAST(coalesce(sum(late_gp), 0) AS DOUBLE) AS late_gp,
           count(*) FILTER (WHERE late_orders > 0) AS late_nights
    FROM d
), sold AS (
    SELECT event_name, CAST(sum(gross_profit) AS DOUBLE) AS gp FROM clean_orders
    WHERE channel = 'Vendor Event' AND event_name IS NOT NULL GROUP BY event_name
), ev AS (
    SELECT sold.gp * (1 + p.a / 100) - e.booth_fee - e.staff_count * e.event_days * 10.0 * p.w AS net,
           e.booth_fee + e.staff_count * e.event_days * 10.0 * p.w AS cost
    FROM sold JOIN clean_events e ON e.event_name = sold.event_name CROSS JOIN p
), r AS (
    SELECT count(*) FILTER (WHERE net / cost < 1) AS review, count(*) FILTER (WHERE net < 0) AS losing FROM ev
)
SELECT p.w AS wage, p.a AS attendance_change_pct, b.tw_days * 10.0 * p.w AS tue_wed_savings,
       b.gp - 3 * (10.0 * b.days + 2.5 * b.fri_sat) * p.w AS storefront_contribution,
       7.5 * p.w * b.late_nights - b.late_gp AS late_night_shortfall,
       CAST(r.review AS BIGINT) AS events_needing_review, CAST(r.losing AS BIGINT) AS events_losing_money
FROM p CROSS JOIN b CROSS JOIN r
