-- Brands ranked by units, then views, overall and in the latest seven days.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
demand AS (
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
),
periods AS (
    SELECT 'all' AS period, * FROM demand
    UNION ALL
    SELECT 'last_week', * FROM demand WHERE date > (SELECT max(date) - 7 FROM activity)
)
SELECT period, brand, sum(views)::BIGINT AS views, sum(units)::BIGINT AS units, sum(revenue) AS revenue,
       rank() OVER (PARTITION BY period ORDER BY sum(units) DESC, sum(views) DESC)::INT AS popularity_rank
FROM periods
GROUP BY period, brand
