-- Share of spiced units per spice level within each channel and over all channels.
WITH u AS (
    SELECT o.channel, i.spice_level, sum(i.quantity) AS units
    FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
    WHERE i.spice_level <> 'Not Applicable'
    GROUP BY o.channel, i.spice_level
), a AS (
    SELECT channel, spice_level, units FROM u
    UNION ALL
    SELECT 'All', spice_level, sum(units) FROM u GROUP BY spice_level
)
SELECT channel, spice_level, CAST(units AS BIGINT) AS units,
       100.0 * units / sum(units) OVER (PARTITION BY channel) AS pct_of_column
FROM a
