-- Headline channel mix: event revenue share, event and open days, summer share, strong and weak event returns.
WITH t AS (
    SELECT CAST(sum(revenue) FILTER (WHERE channel = 'Vendor Event') AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS event_revenue_share,
           count(DISTINCT order_date) FILTER (WHERE channel = 'Vendor Event') AS event_days,
           count(DISTINCT order_date) AS open_days,
           CAST(sum(revenue) FILTER (WHERE month(order_date) IN (7, 8)) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS jul_aug_share
    FROM clean_orders
), s AS (
    SELECT event_name, sum(gross_profit) AS gp FROM clean_orders
    WHERE channel = 'Vendor Event' AND event_name IS NOT NULL GROUP BY event_name
), r AS (
    SELECT (CAST(s.gp AS DOUBLE) - e.booth_fee - e.staff_count * e.event_days * 220.0)
               / (e.booth_fee + e.staff_count * e.event_days * 220.0) AS roi
    FROM s JOIN clean_events e ON e.event_name = s.event_name
), v AS (
    SELECT round(100.0 * roi, 1) AS roi_pct, roi >= 1 AS strong FROM r
)
SELECT t.event_revenue_share, CAST(t.event_days AS BIGINT) AS event_days, CAST(t.open_days AS BIGINT) AS open_days,
       t.jul_aug_share,
       (SELECT min(roi_pct) FROM v WHERE strong) AS strong_roi_min, (SELECT max(roi_pct) FROM v WHERE strong) AS strong_roi_max,
       (SELECT min(roi_pct) FROM v WHERE NOT strong) AS weak_roi_min, (SELECT max(roi_pct) FROM v WHERE NOT strong) AS weak_roi_max
FROM t
