-- Food cost per kept export line: costs file first, then the exported cost, else 30 % of the price.
SELECT p.order_id, p.line_no, p.item_name, TRY_CAST(p.unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(COALESCE(CAST(c.unit_food_cost AS DECIMAL(18,4)), TRY_CAST(p.unit_food_cost AS DECIMAL(18,4)),
                     0.30 * TRY_CAST(p.unit_price AS DECIMAL(18,2))) AS DECIMAL(18,4)) AS unit_food_cost,
       CASE WHEN c.item_name IS NOT NULL THEN 'costs_file'
            WHEN TRY_CAST(p.unit_food_cost AS DECIMAL(18,4)) IS NOT NULL THEN 'export'
            ELSE 'assumed' END AS source
FROM pos_export p
LEFT JOIN item_costs c ON c.item_name = p.item_name
WHERE try_strptime(p.order_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
