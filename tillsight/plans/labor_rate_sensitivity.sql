-- Staffing savings, storefront contribution and event returns as the hourly wage goes from 16 to 28.
WITH d AS (
    SELECT order_date, min(day_of_week_num) AS dow, sum(gross_profit) AS gp,
           sum(gross_profit) FILTER (WHERE hour >= 21) AS late_gp, count(*) FILTER (WHERE hour >= 21) AS late_orders
    FROM clean_orders WHERE channel = 'Storefront' GROUP BY order_date
), b AS (
    SELECT count(*) AS days, CAST(sum(gp) AS DOUBLE) AS gp,
           count(*) FILTER (WHERE dow IN (1, 2)) AS tw_days, avg(CAST(gp AS DOUBLE)) FILTER (WHERE dow IN (1, 2)) AS tw_mean,
           count(*) FILTER (WHERE dow = 3) AS thu_days, count(*) FILTER (WHERE dow IN (4, 5)) AS fri_sat,
           CAST(coalesce(sum(late_gp), 0) AS DOUBLE) AS late_gp, count(*) FILTER (WHERE late_orders > 0) AS late_nights
    FROM d
), sold AS (
    SELECT event_name, CAST(sum(gross_profit) AS DOUBLE) AS gp FROM clean_orders
    WHERE channel = 'Vendor Event' AND event_name IS NOT NULL GROUP BY event_name
), wages AS (
    SELECT * FROM (VALUES (16), (18), (20), (22), (24), (26), (28)) AS t(w)
), roi AS (
    SELECT w, (sold.gp - e.booth_fee - e.staff_count * e.event_days * 10.0 * w)
              / (e.booth_fee + e.staff_count * e.event_days * 10.0 * w) AS roi
    FROM sold JOIN clean_events e ON e.event_name = sold.event_name CROSS JOIN wages
), r AS (
    SELECT w, count(*) FILTER (WHERE roi < 1) AS review, min(roi) AS lo, max(roi) AS hi FROM roi GROUP BY w
)
SELECT CAST(wages.w AS INTEGER) AS hourly_wage,
       CAST(round(b.tw_days * 10.0 * wages.w) AS BIGINT) AS tue_wed_savings,
       CAST(round(b.thu_days * 10.0 * wages.w) AS BIGINT) AS thursday_extra_savings,
       b.tw_mean < 30.0 * wages.w AS tue_wed_below_crew_cost,
       CAST(round(7.5 * wages.w * b.late_nights - b.late_gp) AS BIGINT) AS late_night_shortfall,
       CAST(round(b.gp - 3 * (10.0 * b.days + 2.5 * b.fri_sat) * wages.w) AS BIGINT) AS storefront_contribution,
       CAST(coalesce(r.review, 0) AS BIGINT) AS events_needing_review,
       CAST(round(100.0 * r.lo) AS BIGINT) AS lowest_event_roi_pct,
       CAST(round(100.0 * r.hi) AS BIGINT) AS highest_event_roi_pct
FROM wages CROSS JOIN b LEFT JOIN r ON r.w = wages.w
