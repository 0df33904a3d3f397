-- Share of orders containing a drink, per channel and overall, with profit per drink unit.
WITH per_order AS (
    SELECT o.order_id, o.channel,
           coalesce(bool_or(i.category = 'Drinks'), false) AS has_drink,
           sum(CASE WHEN i.category = 'Drinks' THEN i.quantity ELSE 0 END) AS drink_units,
           sum(CASE WHEN i.category = 'Drinks' THEN i.line_profit ELSE 0 END) AS drink_profit
    FROM clean_orders o LEFT JOIN clean_order_items i ON i.order_id = o.order_id
    GROUP BY o.order_id, o.channel
), rows AS (
    SELECT channel, has_drink, drink_units, drink_profit FROM per_order
    UNION ALL
    SELECT 'All', has_drink, drink_units, drink_profit FROM per_order
)
SELECT channel, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE has_drink) AS BIGINT) AS orders_with_drink,
       count(*) FILTER (WHERE has_drink) / CAST(count(*) AS DOUBLE) AS attach_rate,
       CAST(sum(drink_units) AS BIGINT) AS drink_units,
       CAST(sum(drink_profit) AS DOUBLE) / NULLIF(sum(drink_units), 0) AS drink_profit_per_unit
FROM rows GROUP BY channel
