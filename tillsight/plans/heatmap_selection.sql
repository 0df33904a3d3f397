-- Weekday by hour order counts over all clean orders, with intensity against the busiest 11-23 cell.
WITH h AS (
    SELECT * FROM range(11, 24) AS t(hour)
    UNION
    SELECT DISTINCT hour FROM clean_orders
), grid AS (
    SELECT d.dow, h.hour FROM range(0, 7) AS d(dow) CROSS JOIN h
), g AS (
    SELECT day_of_week_num AS dow, hour, count(*) AS n FROM clean_orders GROUP BY 1, 2
), z AS (
    SELECT grid.dow, grid.hour, coalesce(g.n, 0) AS n FROM grid LEFT JOIN g ON g.dow = grid.dow AND g.hour = grid.hour
)
SELECT CAST(dow AS INTEGER) AS day_of_week_num, CAST(hour AS INTEGER) AS hour, CAST(n AS BIGINT) AS n,
       n / CAST(greatest(1, max(n) FILTER (WHERE hour BETWEEN 11 AND 23) OVER ()) AS DOUBLE) AS intensity
FROM z
