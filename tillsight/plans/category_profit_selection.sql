-- Gross profit, units and net revenue per menu category over all clean lines, every category shown.
WITH g AS (
    SELECT i.category, sum(i.line_profit) AS gp, sum(i.quantity) AS units, sum(i.line_revenue - i.line_discount) AS rev
    FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
    GROUP BY i.category
), c AS (
    SELECT DISTINCT category FROM menu
)
SELECT c.category, CAST(coalesce(g.gp, 0) AS DECIMAL(28,4)) AS gross_profit, CAST(coalesce(g.units, 0) AS BIGINT) AS units,
       CAST(coalesce(g.rev, 0) AS DECIMAL(28,4)) AS net_revenue
FROM c LEFT JOIN g ON g.category = c.category
