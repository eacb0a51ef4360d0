-- Items and revenue per day and buyer's city.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
)
SELECT date, city, count(*) AS items, sum(revenue) AS revenue
FROM sales JOIN customers c ON c.id = customer_id
GROUP BY ALL
