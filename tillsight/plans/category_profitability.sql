-- Units, net revenue, profit, margin and shares per menu category, ranked by profit.
WITH c AS (
    SELECT category, sum(quantity) AS units, sum(line_revenue - line_discount) AS rev, sum(line_profit) AS gp
    FROM clean_order_items GROUP BY category
)
SELECT category, CAST(units AS BIGINT) AS units, CAST(rev AS DECIMAL(28,2)) AS revenue,
       CAST(gp AS DECIMAL(28,2)) AS gross_profit,
       round(100.0 * CAST(gp AS DOUBLE) / CAST(rev AS DOUBLE), 1) AS margin_pct,
       round(100.0 * CAST(rev AS DOUBLE) / sum(CAST(rev AS DOUBLE)) OVER (), 1) AS pct_of_revenue,
       round(100.0 * CAST(gp AS DOUBLE) / sum(CAST(gp AS DOUBLE)) OVER (), 1) AS pct_of_profit,
       CAST(rank() OVER (ORDER BY gp DESC) AS INTEGER) AS profit_rank
FROM c
