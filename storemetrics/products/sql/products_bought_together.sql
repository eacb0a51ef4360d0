-- Each product's five most frequent companions, by brute force.
WITH members AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM products)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
)
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS place,
       b.product_id AS companion_id, count(*) AS orders_together, count(*) / a.baskets AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM members) / b.baskets AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY place <= 5
