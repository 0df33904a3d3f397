-- Peak demand headline numbers: Friday dinner and weekend shares, contribution per market night and storefront day.
WITH t AS (
    SELECT count(*) FILTER (WHERE day_of_week_num = 4 AND hour BETWEEN 17 AND 20) / CAST(count(*) AS DOUBLE) AS friday_dinner_share,
           CAST(sum(revenue) FILTER (WHERE day_of_week_num IN (4, 5)) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS fri_sat_revenue_share
    FROM clean_orders
), d AS (
    SELECT channel, count(*) AS days, count(*) FILTER (WHERE dow IN (4, 5)) AS fri_sat
    FROM (SELECT DISTINCT channel, order_date, day_of_week_num AS dow FROM clean_orders) AS x GROUP BY channel
), g AS (
    SELECT channel, CAST(sum(gross_profit) AS DOUBLE) AS gp FROM clean_orders GROUP BY channel
), c AS (
    SELECT g.channel,
           CASE g.channel WHEN 'Storefront' THEN (g.gp - 22.0 * 3 * (10.0 * d.days + 2.5 * d.fri_sat)) / d.days
                          WHEN 'Night Market' THEN (g.gp - 22.0 * 3 * 6.0 * d.days - 85.0 * d.days) / d.days END AS per_day
    FROM g JOIN d ON d.channel = g.channel
)
SELECT t.friday_dinner_share, t.fri_sat_revenue_share,
       CAST((SELECT per_day FROM c WHERE channel = 'Night Market') AS DECIMAL(28,2)) AS night_market_contribution_per_night,
       CAST((SELECT per_day FROM c WHERE channel = 'Storefront') AS DECIMAL(28,2)) AS storefront_contribution_per_day
FROM t
