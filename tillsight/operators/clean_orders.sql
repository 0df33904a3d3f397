-- Clean orders: distinct headers with official labels, priced from their clean
-- lines, with time parts, daypart, loyalty flag and days since the previous order.
WITH headers AS (
    SELECT DISTINCT * FROM raw_orders
), events AS (
    SELECT lower(regexp_replace(event_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k, min(event_name) AS event_name
    FROM event_calendar GROUP BY 1
), std AS (
    SELECT h.order_id, h.order_datetime,
           CASE lower(regexp_replace(h.channel, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               WHEN 'storefront' THEN 'Storefront' WHEN 'night market' THEN 'Night Market'
               WHEN 'vendor event' THEN 'Vendor Event' END AS channel,
           e.event_name,
           CASE lower(regexp_replace(h.payment_method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               WHEN 'card' THEN 'Card' WHEN 'cash' THEN 'Cash' WHEN 'apple pay' THEN 'Apple Pay'
               WHEN 'online' THEN 'Online' END AS payment_method,
           CASE lower(regexp_replace(h.order_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               WHEN 'dine-in' THEN 'Dine-in' WHEN 'takeout' THEN 'Takeout'
               WHEN 'delivery app' THEN 'Delivery App' END AS order_type,
           h.customer_id,
           COALESCE(h.discount_amount, 0) AS discount_amount,
           h.tip_amount,
           CASE WHEN h.prep_time_minutes > 0 AND h.prep_time_minutes <= 120 THEN h.prep_time_minutes END
               AS prep_time_minutes
    FROM headers h
    LEFT JOIN events e ON e.k = lower(regexp_replace(h.event_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
), totals AS (
    SELECT order_id,
           CAST(SUM(line_revenue) AS DECIMAL(18,2)) AS subtotal,
           CAST(SUM(line_food_cost) AS DECIMAL(18,2)) AS food_cost_total,
           CAST(SUM(quantity) AS INTEGER) AS item_count
    FROM clean_order_items GROUP BY order_id
), cust AS (
    SELECT DISTINCT customer_id, COALESCE(loyalty_member, false) AS loyalty_member FROM raw_customers
), priced AS (
    SELECT s.*, t.item_count, t.subtotal, t.food_cost_total,
           CAST(t.subtotal - s.discount_amount AS DECIMAL(18,2)) AS revenue,
           CAST(t.subtotal - s.discount_amount - t.food_cost_total AS DECIMAL(18,2)) AS gross_profit
    FROM std s JOIN totals t ON t.order_id = s.order_id
)
SELECT p.order_id, p.order_datetime, CAST(p.order_datetime AS DATE) AS order_date, p.channel, p.event_name,
       p.payment_method, p.order_type, p.customer_id,
       CASE WHEN p.customer_id IS NOT NULL THEN c.loyalty_member END AS loyalty_member,
       p.discount_amount, p.tip_amount, p.prep_time_minutes, p.item_count, p.subtotal, p.revenue,
       p.food_cost_total, p.gross_profit,
       -- 100 * gross_profit / revenue rounded half away from zero to 2 decimals, in exact integer arithmetic
       CASE WHEN p.revenue <> 0
            THEN CAST(CASE WHEN (p.gross_profit < 0) <> (p.revenue < 0) THEN -1 ELSE 1 END
                      * ((2 * 10000 * abs(CAST(p.gross_profit * 100 AS HUGEINT)) + abs(CAST(p.revenue * 100 AS HUGEINT)))
                         // (2 * abs(CAST(p.revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS gross_margin_pct,
       CAST(hour(p.order_datetime) AS INTEGER) AS hour,
       dayname(p.order_datetime) AS day_of_week,
       CAST(isodow(p.order_datetime) - 1 AS INTEGER) AS day_of_week_num,
       CAST(month(p.order_datetime) AS INTEGER) AS month,
       strftime(p.order_datetime, '%b') AS month_name,
       'Q' || CAST(quarter(p.order_datetime) AS VARCHAR) AS quarter,
       isodow(p.order_datetime) >= 6 AS is_weekend,
       CASE WHEN hour(p.order_datetime) <= 10 THEN 'Early' WHEN hour(p.order_datetime) <= 13 THEN 'Lunch'
            WHEN hour(p.order_datetime) <= 16 THEN 'Afternoon' WHEN hour(p.order_datetime) <= 20 THEN 'Dinner'
            ELSE 'Late Night' END AS daypart,
       CAST(CASE WHEN p.customer_id IS NOT NULL THEN date_diff('day',
                lag(CAST(p.order_datetime AS DATE)) OVER (PARTITION BY p.customer_id
                                                          ORDER BY p.order_datetime, p.order_id),
                CAST(p.order_datetime AS DATE)) END AS INTEGER) AS days_to_repeat_order
FROM priced p
LEFT JOIN cust c ON c.customer_id = p.customer_id
