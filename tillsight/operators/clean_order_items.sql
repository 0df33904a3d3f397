-- Clean order lines: distinct raw lines of known orders, absolute quantities,
-- menu and spice names, line money and the order discount spread by line value.
WITH headers AS (
    SELECT DISTINCT * FROM raw_orders
), lines AS (
    SELECT DISTINCT order_id, item_id, level_id, quantity, unit_price FROM raw_order_items
), priced AS (
    SELECT l.order_id, l.item_id, l.level_id, CAST(abs(l.quantity) AS INTEGER) AS quantity, l.unit_price,
           m.item_name, m.category, m.food_cost AS unit_food_cost,
           COALESCE(s.level_name, 'Not Applicable') AS spice_level,
           abs(l.quantity) * l.unit_price AS rev,
           abs(l.quantity) * m.food_cost AS food,
           COALESCE(h.discount_amount, 0) AS discount
    FROM lines l
    JOIN headers h ON h.order_id = l.order_id
    LEFT JOIN menu m ON m.item_id = l.item_id
    LEFT JOIN spice_levels s ON s.level_id = l.level_id
), totals AS (
    SELECT *, SUM(rev) OVER (PARTITION BY order_id) AS order_rev FROM priced
), shared AS (
    -- discount * rev / order_rev rounded half up to 4 decimals, in exact integer arithmetic (cents in, 1e-4 out)
    SELECT *, CASE WHEN order_rev <> 0 THEN
               CAST((2 * 100 * CAST(discount * 100 AS HUGEINT) * CAST(rev * 100 AS HUGEINT) + CAST(order_rev * 100 AS HUGEINT))
                    // (2 * CAST(order_rev * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))
           END AS disc
    FROM totals
)
SELECT CAST(row_number() OVER (ORDER BY order_id, item_id, level_id, quantity, unit_price) AS BIGINT) AS line_id,
       order_id, item_id, level_id, quantity, unit_price, item_name, category, unit_food_cost, spice_level,
       CAST(rev AS DECIMAL(18,4)) AS line_revenue,
       CAST(food AS DECIMAL(18,4)) AS line_food_cost,
       CAST(disc AS DECIMAL(18,4)) AS line_discount,
       CAST(rev - disc - food AS DECIMAL(18,4)) AS line_profit
FROM shared
