-- Order headers of a point-of-sale export: earliest line time, first non-null value per
-- attribute in line order, and labels mapped through the synonym tables.
WITH kept AS (
    SELECT *, CAST(try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           TRY_CAST(line_no AS BIGINT) AS ln
    FROM pos_export
    WHERE try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), firsts AS (
    SELECT order_id, min(ts) AS order_datetime,
           first(channel ORDER BY ts, ln) FILTER (WHERE channel IS NOT NULL) AS channel,
           first(event_name ORDER BY ts, ln) FILTER (WHERE event_name IS NOT NULL) AS event_name,
           first(payment_method ORDER BY ts, ln) FILTER (WHERE payment_method IS NOT NULL) AS payment_method,
           first(order_type ORDER BY ts, ln) FILTER (WHERE order_type IS NOT NULL) AS order_type,
           first(customer_id ORDER BY ts, ln) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
           first(discount_amount ORDER BY ts, ln) FILTER (WHERE discount_amount IS NOT NULL) AS discount_amount,
           first(tip_amount ORDER BY ts, ln) FILTER (WHERE tip_amount IS NOT NULL) AS tip_amount,
           first(prep_time_minutes ORDER BY ts, ln) FILTER (WHERE prep_time_minutes IS NOT NULL) AS prep_time_minutes
    FROM kept GROUP BY order_id
)
SELECT order_id, order_datetime,
       CASE lower(regexp_replace(channel, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
           WHEN 'storefront' THEN 'Storefront' WHEN 'store' THEN 'Storefront' WHEN 'restaurant' THEN 'Storefront'
           WHEN 'brick and mortar' THEN 'Storefront'
           WHEN 'night market' THEN 'Night Market' WHEN 'market' THEN 'Night Market'
           WHEN 'vendor event' THEN 'Vendor Event' WHEN 'event' THEN 'Vendor Event'
           WHEN 'festival' THEN 'Vendor Event' WHEN 'popup' THEN 'Vendor Event'
           ELSE 'Storefront' END AS channel,
       event_name,
       CASE lower(regexp_replace(payment_method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
           WHEN 'cash' THEN 'Cash' WHEN 'apple pay' THEN 'Apple Pay' WHEN 'applepay' THEN 'Apple Pay'
           WHEN 'online' THEN 'Online' WHEN 'app' THEN 'Online' WHEN 'web' THEN 'Online'
           ELSE 'Card' END AS payment_method,
       CASE lower(regexp_replace(order_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
           WHEN 'dine-in' THEN 'Dine-in' WHEN 'dine in' THEN 'Dine-in' WHEN 'here' THEN 'Dine-in'
           WHEN 'delivery app' THEN 'Delivery App' WHEN 'delivery' THEN 'Delivery App'
           WHEN 'doordash' THEN 'Delivery App' WHEN 'uber eats' THEN 'Delivery App'
           WHEN 'ubereats' THEN 'Delivery App' WHEN 'grubhub' THEN 'Delivery App'
           ELSE 'Takeout' END AS order_type,
       customer_id,
       TRY_CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
       COALESCE(TRY_CAST(tip_amount AS DECIMAL(18,2)), 0) AS tip_amount,
       TRY_CAST(prep_time_minutes AS DOUBLE) AS prep_time_minutes
FROM firsts
