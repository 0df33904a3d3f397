-- Export lines whose order time is not a real 'yyyy-MM-dd HH:mm:ss' date-time.
SELECT order_id, line_no, order_datetime, 'unparseable order_datetime' AS reason
FROM pos_export
WHERE try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S') IS NULL
