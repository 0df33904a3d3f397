-- Order counts per weekday (rows) and daypart (columns), zero filled.
WITH days AS (
    SELECT CAST(d AS INTEGER) AS day_of_week_num,
           ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][d + 1] AS day_of_week
    FROM range(7) t(d)
), c AS (
    SELECT day_of_week_num,
           count(*) FILTER (WHERE daypart = 'Early') AS early,
           count(*) FILTER (WHERE daypart = 'Lunch') AS lunch,
           count(*) FILTER (WHERE daypart = 'Afternoon') AS afternoon,
           count(*) FILTER (WHERE daypart = 'Dinner') AS dinner,
           count(*) FILTER (WHERE daypart = 'Late Night') AS late_night
    FROM clean_orders GROUP BY day_of_week_num
)
SELECT d.day_of_week_num, d.day_of_week,
       CAST(COALESCE(early, 0) AS BIGINT) AS early, CAST(COALESCE(lunch, 0) AS BIGINT) AS lunch,
       CAST(COALESCE(afternoon, 0) AS BIGINT) AS afternoon, CAST(COALESCE(dinner, 0) AS BIGINT) AS dinner,
       CAST(COALESCE(late_night, 0) AS BIGINT) AS late_night,
       CAST(COALESCE(early, 0) + COALESCE(lunch, 0) + COALESCE(afternoon, 0) + COALESCE(dinner, 0)
            + COALESCE(late_night, 0) AS BIGINT) AS total
FROM days d LEFT JOIN c ON c.day_of_week_num = d.day_of_week_num
