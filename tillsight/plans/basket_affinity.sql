-- Pairs of menu items by the number of orders that hold both.
WITH held AS (SELECT DISTINCT order_id, item_id, item_name FROM clean_order_items),
     item_orders AS (SELECT item_id, count(*) AS n FROM held GROUP BY item_id),
     total AS (SELECT count(*) AS n FROM clean_orders)
SELECT x.item_id AS item_id_a, y.item_id AS item_id_b, x.item_name AS item_a, y.item_name AS item_b,
       any_value(p.n) AS baskets_a, any_value(q.n) AS baskets_b, count(*) AS baskets_both,
       count(*) / any_value(total.n) AS support,
       count(*) / any_value(p.n) AS confidence_a_to_b,
       count(*) / any_value(q.n) AS confidence_b_to_a,
       count(*)::DOUBLE * any_value(total.n) / (any_value(p.n)::DOUBLE * any_value(q.n)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.item_id < y.item_id
JOIN item_orders p ON p.item_id = x.item_id
JOIN item_orders q ON q.item_id = y.item_id
CROSS JOIN total
GROUP BY ALL
