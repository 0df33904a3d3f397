-- Integrity checks on the clean tables: offending rows per check, passed when there are none.
WITH o AS (
    SELECT count(*) - count(DISTINCT order_id) AS order_id_unique,
           count(*) FILTER (WHERE channel NOT IN ('Storefront', 'Night Market', 'Vendor Event')) AS channel_domain,
           count(*) FILTER (WHERE payment_method NOT IN ('Card', 'Cash', 'Apple Pay', 'Online')) AS payment_domain,
           count(*) FILTER (WHERE order_type NOT IN ('Dine-in', 'Takeout', 'Delivery App')) AS order_type_domain,
           count(*) FILTER (WHERE abs(revenue - (subtotal - discount_amount)) >= 0.011
                               OR abs(gross_profit - (revenue - food_cost_total)) >= 0.011) AS order_arithmetic,
           count(*) FILTER (WHERE revenue <= 0) AS revenue_positive,
           count(*) FILTER (WHERE prep_time_minutes <= 0 OR prep_time_minutes > 120) AS prep_range,
           count(*) FILTER (WHERE daypart = 'Early') AS early_orders,
           coalesce(sum(gross_profit), 0) AS gp
    FROM clean_orders
), i AS (
    SELECT count(*) FILTER (WHERE quantity <= 0) AS quantity_positive, coalesce(sum(line_profit), 0) AS lp,
           (SELECT count(*) FROM clean_order_items l WHERE l.order_id NOT IN (SELECT order_id FROM clean_orders)) AS line_order_ref
    FROM clean_order_items
), d AS (
    SELECT coalesce(sum(k - 1), 0) AS line_duplicates FROM (
        SELECT count(*) AS k FROM clean_order_items
        GROUP BY order_id, item_id, level_id, quantity, unit_price, item_name, category, unit_food_cost, spice_level,
                 line_revenue, line_food_cost, line_discount, line_profit) AS g
), c AS (
    SELECT (SELECT count(*) - count(DISTINCT customer_id) FROM clean_customers) AS customer_id_unique,
           (SELECT count(*) FROM clean_orders WHERE customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS order_customer_ref
), a AS (
    SELECT * FROM o CROSS JOIN i CROSS JOIN d CROSS JOIN c
), r AS (
    SELECT 'order_id_unique' AS check_name, 'orders' AS table_name, order_id_unique AS failures FROM a
    UNION ALL SELECT 'customer_id_unique', 'customers', customer_id_unique FROM a
    UNION ALL SELECT 'line_duplicates', 'order_items', line_duplicates FROM a
    UNION ALL SELECT 'quantity_positive', 'order_items', quantity_positive FROM a
    UNION ALL SELECT 'channel_domain', 'orders', channel_domain FROM a
    UNION ALL SELECT 'payment_domain', 'orders', payment_domain FROM a
    UNION ALL SELECT 'order_type_domain', 'orders', order_type_domain FROM a
    UNION ALL SELECT 'order_arithmetic', 'orders', order_arithmetic FROM a
    UNION ALL SELECT 'revenue_positive', 'orders', revenue_positive FROM a
    UNION ALL SELECT 'line_order_ref', 'order_items', line_order_ref FROM a
    UNION ALL SELECT 'order_customer_ref', 'orders', order_customer_ref FROM a
    UNION ALL SELECT 'prep_range', 'orders', prep_range FROM a
    UNION ALL SELECT 'profit_totals', 'order_items', CASE WHEN abs(lp - gp) > 2.0 THEN 1 ELSE 0 END FROM a
    UNION ALL SELECT 'early_orders', 'orders', early_orders FROM a
)
SELECT check_name, table_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
