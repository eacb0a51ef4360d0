-- Sales for every combination of month, city and category.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
lines AS (
    SELECT sales.*, date_trunc('month', date)::DATE AS month_start, city, k.name AS category
    FROM sales LEFT JOIN customers c ON c.id = customer_id LEFT JOIN categories k ON k.id = category_id
)
SELECT grouping(month_start, city, category)::INT AS level, month_start, city, category,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM lines
GROUP BY CUBE (month_start, city, category)
HAVING count(*) > 0
