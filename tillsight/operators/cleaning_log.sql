-- Change log of the cleaning run: rows each rule touched per table, with raw and clean row counts.
WITH o AS (SELECT DISTINCT * FROM raw_orders),
i AS (SELECT DISTINCT * FROM raw_order_items),
c AS (SELECT DISTINCT * FROM raw_customers),
hist AS (
    SELECT customer_id, min(order_date) AS first_date FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
counts AS (
    SELECT 'orders' AS table_name, 'duplicate_rows' AS issue, (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM o) AS n
    UNION ALL SELECT 'orders', 'channel_changed',
        (SELECT count(*) FROM o WHERE channel IS NOT NULL AND channel NOT IN ('Storefront', 'Night Market', 'Vendor Event'))
    UNION ALL SELECT 'orders', 'payment_method_changed',
        (SELECT count(*) FROM o WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Card', 'Cash', 'Apple Pay', 'Online'))
    UNION ALL SELECT 'orders', 'order_type_changed',
        (SELECT count(*) FROM o WHERE order_type IS NOT NULL AND order_type NOT IN ('Dine-in', 'Takeout', 'Delivery App'))
    UNION ALL SELECT 'orders', 'event_name_changed',
        (SELECT count(*) FROM o WHERE event_name IS NOT NULL AND event_name NOT IN (SELECT event_name FROM event_calendar))
    UNION ALL SELECT 'orders', 'blank_discount', (SELECT count(*) FROM o WHERE discount_amount IS NULL)
    UNION ALL SELECT 'orders', 'bad_prep_time',
        (SELECT count(*) FROM o WHERE prep_time_minutes <= 0 OR prep_time_minutes > 120)
    UNION ALL SELECT 'orders', 'no_lines', (SELECT count(*) FROM o) - (SELECT count(*) FROM clean_orders)
    UNION ALL SELECT 'order_items', 'duplicate_rows', (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM i)
    UNION ALL SELECT 'order_items', 'negative_quantity', (SELECT count(*) FROM i WHERE quantity < 0)
    UNION ALL SELECT 'order_items', 'orphan_lines',
        (SELECT count(*) FROM i WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL))
    UNION ALL SELECT 'order_items', 'price_mismatch',
        (SELECT count(*) FROM clean_order_items l JOIN menu m ON m.item_id = l.item_id WHERE l.unit_price <> m.base_price)
    UNION ALL SELECT 'customers', 'duplicate_rows', (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM c)
    UNION ALL SELECT 'customers', 'bad_zip',
        (SELECT count(*) FROM c WHERE NOT coalesce(regexp_full_match(zip_code, '[0-9]{5}'), false))
    UNION ALL SELECT 'customers', 'first_date_disagrees',
        (SELECT count(*) FROM c LEFT JOIN hist h ON h.customer_id = c.customer_id
         WHERE c.first_order_date IS DISTINCT FROM h.first_date)
    UNION ALL SELECT 'customers', 'no_orders',
        (SELECT count(*) FROM c WHERE customer_id NOT IN (SELECT customer_id FROM hist))
    UNION ALL SELECT 'events', 'event_days', (SELECT count(*) FROM event_calendar)
),
totals AS (
    SELECT 'orders' AS table_name, (SELECT count(*) FROM raw_orders) AS raw_rows, (SELECT count(*) FROM clean_orders) AS clean_rows
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM clean_order_items)
    UNION ALL SELECT 'customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM hist h JOIN c ON c.customer_id = h.customer_id)
    UNION ALL SELECT 'events', (SELECT count(*) FROM event_calendar), (SELECT count(*) FROM event_calendar)
)
SELECT counts.table_name, counts.issue, CAST(counts.n AS BIGINT) AS rows,
       CAST(totals.raw_rows AS BIGINT) AS raw_rows, CAST(totals.clean_rows AS BIGINT) AS clean_rows
FROM counts JOIN totals ON totals.table_name = counts.table_name
