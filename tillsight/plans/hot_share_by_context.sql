-- Share of Extra Hot and Reaper units among spiced units, overall and in three contexts.
WITH l AS (
    SELECT o.channel, o.daypart, i.spice_level, i.quantity
    FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
    WHERE i.spice_level <> 'Not Applicable'
), c AS (
    SELECT 'all' AS context, * FROM l
    UNION ALL SELECT 'vendor_event', * FROM l WHERE channel = 'Vendor Event'
    UNION ALL SELECT 'storefront', * FROM l WHERE channel = 'Storefront'
    UNION ALL SELECT 'late_night', * FROM l WHERE daypart = 'Late Night'
), ctx AS (
    SELECT * FROM (VALUES ('all'), ('vendor_event'), ('storefront'), ('late_night')) AS t(context)
), g AS (
    SELECT context, sum(quantity) AS spiced,
           sum(quantity) FILTER (WHERE spice_level IN ('Extra Hot', 'Reaper')) AS hot,
           sum(quantity) FILTER (WHERE spice_level IN ('Medium', 'Hot')) AS medium_hot
    FROM c GROUP BY context
)
SELECT ctx.context, CAST(coalesce(g.spiced, 0) AS BIGINT) AS spiced_units, CAST(coalesce(g.hot, 0) AS BIGINT) AS hot_units,
       CAST(coalesce(g.medium_hot, 0) AS BIGINT) AS medium_hot_units,
       coalesce(g.hot, 0) / CAST(NULLIF(g.spiced, 0) AS DOUBLE) AS hot_share
FROM ctx LEFT JOIN g ON g.context = ctx.context
