-- Units and share per spice level over all clean lines, all six levels shown.
WITH g AS (
    SELECT i.spice_level, sum(i.quantity) AS units
    FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
    WHERE i.spice_level <> 'Not Applicable' GROUP BY i.spice_level
), j AS (
    SELECT s.level_name AS spice_level, s.heat_rank, coalesce(g.units, 0) AS units
    FROM spice_levels s LEFT JOIN g ON g.spice_level = s.level_name
)
SELECT spice_level, CAST(heat_rank AS INTEGER) AS heat_rank, CAST(units AS BIGINT) AS units,
       coalesce(100.0 * units / NULLIF(sum(units) OVER (), 0), 0) AS share_pct
FROM j
