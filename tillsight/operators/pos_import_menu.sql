-- Menu derived from the export lines: first known category, median price and food cost, id by name order.
WITH kept AS (
    SELECT *, try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') AS ts, TRY_CAST(line_no AS BIGINT) AS ln,
           TRY_CAST(unit_price AS DECIMAL(18,2)) AS price
    FROM pos_export
    WHERE try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), costed AS (
    SELECT k.*, COALESCE(CAST(c.unit_food_cost AS DECIMAL(18,4)), TRY_CAST(k.unit_food_cost AS DECIMAL(18,4)),
                         CAST(0.30 * k.price AS DECIMAL(18,4))) AS cost
    FROM kept k LEFT JOIN item_costs c ON c.item_name = k.item_name
), g AS (
    SELECT item_name,
           first(category ORDER BY ts, order_id, ln) FILTER (WHERE category IS NOT NULL) AS category,
           median(price) AS base_price, median(cost) AS food_cost
    FROM costed GROUP BY item_name
)
SELECT CAST(row_number() OVER (ORDER BY item_name) AS BIGINT) AS item_id, item_name,
       COALESCE(category, 'Uncategorized') AS category,
       CAST(base_price AS DECIMAL(18,4)) AS base_price, CAST(food_cost AS DECIMAL(18,4)) AS food_cost,
       contains(lower(COALESCE(category, 'Uncategorized')), 'combo') AS is_combo
FROM g
