-- Units, line revenue and profit by category and item, with category subtotals and a grand total.
SELECT CASE WHEN grouping(category) = 1 THEN 'total' WHEN grouping(item_name) = 1 THEN 'category' ELSE 'item' END AS level,
       category, item_name, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_revenue) AS DECIMAL(28,4)) AS line_revenue, CAST(sum(line_profit) AS DECIMAL(28,4)) AS line_profit
FROM clean_order_items
GROUP BY ROLLUP (category, item_name)
