-- Units per spice level within each channel, share of the channel's spiced units and popularity rank.
WITH u AS (
    SELECT o.channel, s.level_name AS spice_level, s.heat_rank, sum(i.quantity) AS units
    FROM clean_order_items i
    JOIN clean_orders o ON o.order_id = i.order_id
    JOIN spice_levels s ON s.level_id = i.level_id
    GROUP BY o.channel, s.level_name, s.heat_rank
)
SELECT channel, spice_level, heat_rank, CAST(units AS BIGINT) AS units,
       round(100.0 * units / sum(units) OVER (PARTITION BY channel), 1) AS pct_of_channel_units,
       CAST(rank() OVER (PARTITION BY channel ORDER BY units DESC) AS INTEGER) AS popularity_rank
FROM u
