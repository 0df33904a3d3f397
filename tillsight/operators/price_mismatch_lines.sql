-- Clean order lines charged at a price other than the menu base price of their item.
SELECT i.line_id, i.order_id, i.item_id, i.item_name, i.unit_price, m.base_price,
       CAST(i.unit_price - m.base_price AS DECIMAL(18,2)) AS difference
FROM clean_order_items i JOIN menu m ON m.item_id = i.item_id
WHERE i.unit_price <> m.base_price
