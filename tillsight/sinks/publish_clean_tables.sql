-- Rows and revenue of each published table, facts by month.
SELECT 'menu' AS table_name, 'all' AS order_month, count(*) AS row_count, NULL::DECIMAL(28,2) AS amount FROM menu
UNION ALL SELECT 'spice_levels', 'all', count(*), NULL FROM spice_levels
UNION ALL SELECT 'events', 'all', count(*), NULL FROM clean_events
UNION ALL SELECT 'customers', 'all', count(*), NULL FROM clean_customers
UNION ALL SELECT 'orders', strftime(order_datetime, '%Y-%m'), count(*), sum(revenue) FROM clean_orders GROUP BY 2
UNION ALL SELECT 'order_items', strftime(o.order_datetime, '%Y-%m'), count(*), sum(i.line_revenue)
FROM clean_order_items i JOIN clean_orders o USING (order_id) GROUP BY 2
