-- Every register and day that sold or was counted, with what should be in the drawer.
WITH placed AS (
  SELECT coalesce((SELECT r.register_id FROM order_registers r WHERE r.order_id = o.order_id), 'Unassigned') AS register_id,
         o.order_date AS business_date, o.payment_method = 'Cash' AS cash, o.revenue
  FROM clean_orders o),
counted AS (SELECT DISTINCT * FROM register_counts),
keys AS (SELECT register_id, business_date FROM placed UNION SELECT register_id, business_date FROM counted),
sold AS (
  SELECT k.register_id, k.business_date, count(p.cash) AS orders, count(*) FILTER (p.cash) AS cash_orders,
         coalesce(sum(p.revenue) FILTER (p.cash), 0)::DECIMAL(28,2) AS cash_sales
  FROM keys k LEFT JOIN placed p USING (register_id, business_date) GROUP BY ALL)
SELECT s.*, (c.opening_float + s.cash_sales - coalesce(c.paid_out, 0))::DECIMAL(28,2) AS expected_cash,
       c.counted_cash::DECIMAL(28,2) AS counted_cash,
       (c.counted_cash - c.opening_float - s.cash_sales + coalesce(c.paid_out, 0))::DECIMAL(28,2) AS difference
FROM sold s LEFT JOIN counted c USING (register_id, business_date)
