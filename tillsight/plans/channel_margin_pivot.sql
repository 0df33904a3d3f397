-- Per channel: revenue, profit and the plain mean of order margin percentages.
SELECT channel, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(28,2)) AS gross_profit,
       avg(gross_margin_pct) AS avg_margin_pct
FROM clean_orders GROUP BY channel
