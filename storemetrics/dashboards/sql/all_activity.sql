-- The distinct days on which each customer viewed or ordered.
SELECT customer_id, view_timestamp::DATE AS activity_date FROM product_views
UNION
SELECT customer_id, order_timestamp::DATE FROM shop_orders
