-- The ten most profitable items over all clean lines, ties by item name.
WITH g AS (
    SELECT i.item_name, sum(i.line_profit) AS gp, sum(i.line_revenue - i.line_discount) AS rev, sum(i.quantity) AS units
    FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
    GROUP BY i.item_name
), r AS (
    SELECT *, row_number() OVER (ORDER BY gp DESC, item_name ASC) AS position FROM g
)
SELECT CAST(position AS INTEGER) AS position, item_name, CAST(gp AS DECIMAL(28,4)) AS gross_profit,
       CAST(rev AS DECIMAL(28,4)) AS net_revenue, CAST(units AS BIGINT) AS units,
       100.0 * CAST(gp AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS margin_pct
FROM r WHERE position <= 10
