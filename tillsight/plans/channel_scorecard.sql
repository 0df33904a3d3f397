-- Per channel: sales, labor and booth costs, contribution after direct costs, ranked per labor hour.
WITH days AS (
    SELECT DISTINCT channel, order_date, day_of_week_num FROM clean_orders
), d AS (
    SELECT channel, count(*) AS operating_days,
           count(*) FILTER (WHERE day_of_week_num IN (4, 5)) AS fri_sat_days
    FROM days GROUP BY channel
), ev AS (
    SELECT sum(staff_count * event_days * 10.0) AS hours, sum(booth_fee) AS fees FROM clean_events
), s AS (
    SELECT channel, count(*) AS orders, sum(revenue) AS rev, sum(gross_profit) AS gp, avg(prep_time_minutes) AS prep
    FROM clean_orders GROUP BY channel
), c AS (
    SELECT s.*, d.operating_days,
           CASE s.channel WHEN 'Storefront' THEN 3 * (10.0 * d.operating_days + 2.5 * d.fri_sat_days)
                          WHEN 'Night Market' THEN 3 * 6.0 * d.operating_days
                          ELSE ev.hours END AS labor_hours,
           CASE s.channel WHEN 'Storefront' THEN 0.0
                          WHEN 'Night Market' THEN 85.0 * d.operating_days
                          ELSE CAST(ev.fees AS DOUBLE) END AS booth
    FROM s JOIN d ON d.channel = s.channel CROSS JOIN ev
), k AS (
    SELECT *, 22.0 * labor_hours AS labor, CAST(gp AS DOUBLE) - 22.0 * labor_hours - booth AS contribution FROM c
)
SELECT channel, CAST(orders AS BIGINT) AS orders, CAST(operating_days AS BIGINT) AS operating_days,
       CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(gp AS DECIMAL(28,2)) AS gross_profit,
       round(100.0 * CAST(gp AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0), 2) AS margin_pct,
       CAST(rev / orders AS DECIMAL(28,2)) AS avg_order_value, round(prep, 1) AS avg_prep_min,
       CAST(labor AS DECIMAL(28,2)) AS labor_cost, CAST(booth AS DECIMAL(28,2)) AS booth_fees,
       CAST(contribution AS DECIMAL(28,2)) AS contribution,
       CAST(CAST(gp AS DOUBLE) / NULLIF(labor_hours, 0) AS DECIMAL(28,2)) AS gp_per_labor_hour,
       CAST(contribution / operating_days AS DECIMAL(28,2)) AS contribution_per_day,
       CAST(rank() OVER (ORDER BY contribution / NULLIF(labor_hours, 0) DESC NULLS LAST) AS INTEGER) AS rank
FROM k
