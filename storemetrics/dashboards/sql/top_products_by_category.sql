-- The five most popular products of each category in every week.
WITH demand AS (
    SELECT date, customer_id, product_id, p.name AS product_name, c.name AS category, b.name AS brand,
           views, units, units * p.price::DECIMAL(38, 2) AS revenue
    FROM (
        SELECT view_timestamp::DATE AS date, customer_id, product_id, 1 AS views, 0 AS units FROM product_views
        UNION ALL
        SELECT order_timestamp::DATE, customer_id, product_id, 0, quantity
        FROM order_items JOIN shop_orders o ON o.id = order_id
    )
    JOIN products p ON p.id = product_id
    LEFT JOIN categories c ON c.id = p.category_id
    LEFT JOIN brands b ON b.id = p.brand_id
)
SELECT date_trunc('week', date)::DATE AS week_start, category,
       row_number() OVER (
           PARTITION BY week_start, category ORDER BY sum(units) DESC, sum(views) DESC, product_id
       )::INT AS place,
       product_id, product_name, sum(units)::BIGINT AS units, sum(views)::BIGINT AS views
FROM demand
GROUP BY week_start, category, product_id, product_name
QUALIFY place <= 5
