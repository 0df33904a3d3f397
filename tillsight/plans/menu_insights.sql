-- Menu headline numbers per category, with wing units, drink attach rate, drink profit and add-on upside.
WITH c AS (
    SELECT category, sum(line_revenue - line_discount) AS rev, sum(line_profit) AS gp, sum(quantity) AS units
    FROM clean_order_items GROUP BY category
), w AS (
    SELECT sum(quantity) AS wing_units FROM clean_order_items WHERE category = 'Wings' OR item_name = 'Wing Combo'
), dr AS (
    SELECT CAST(sum(line_profit) AS DOUBLE) / NULLIF(sum(quantity), 0) AS per_unit FROM clean_order_items WHERE category = 'Drinks'
), att AS (
    SELECT count(*) AS orders,
           count(*) FILTER (WHERE order_id IN (SELECT order_id FROM clean_order_items WHERE category = 'Drinks'))
               / CAST(count(*) AS DOUBLE) AS attach
    FROM clean_orders
)
SELECT c.category, CAST(c.rev AS DECIMAL(28,4)) AS net_revenue, CAST(c.gp AS DECIMAL(28,4)) AS gross_profit,
       CAST(c.units AS BIGINT) AS units, CAST(c.gp AS DOUBLE) / NULLIF(CAST(c.rev AS DOUBLE), 0) AS margin,
       CAST(w.wing_units AS BIGINT) AS wing_units, att.attach AS drink_attach, dr.per_unit AS drink_profit_per_unit,
       att.orders * 0.07 * dr.per_unit AS drink_upside
FROM c CROSS JOIN w CROSS JOIN dr CROSS JOIN att
