-- Categories ranked within each month by units, then views.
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
SELECT date_trunc('month', date)::DATE AS month_start, category,
       sum(views)::BIGINT AS views, sum(units)::BIGINT AS units, sum(revenue) AS revenue,
       rank() OVER (PARTITION BY month_start ORDER BY sum(units) DESC, sum(views) DESC)::INT AS popularity_rank
FROM demand
GROUP BY month_start, category
