-- Every sold item with its order, price and buyer's city.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
)
SELECT sales.id AS item_id, order_id, date AS order_date, customer_id, city, product_id, quantity, price,
       revenue AS amount
FROM sales LEFT JOIN customers c ON c.id = customer_id
