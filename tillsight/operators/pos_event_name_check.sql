-- Event names on imported event orders that the event calendar does not know (exact text), with order counts.
SELECT event_name, CAST(count(*) AS BIGINT) AS orders
FROM pos_import_orders
WHERE channel = 'Vendor Event' AND event_name IS NOT NULL
  AND event_name NOT IN (SELECT event_name FROM event_calendar WHERE event_name IS NOT NULL)
GROUP BY event_name
