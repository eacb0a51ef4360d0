-- The KPIs of every category and brand on every day.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
),
demand AS (
    SELECT f.*, quantity * price::DECIMAL(38, 2) AS revenue,
           unnest(['category', 'brand']) AS dimension, unnest([c.name, b.name]) AS segment
    FROM (
        SELECT view_timestamp::DATE AS date, customer_id, product_id, NULL AS order_id, 0 AS quantity, 1 AS views
        FROM product_views
        UNION ALL
        SELECT order_timestamp::DATE, customer_id, product_id, order_id, quantity, 0
        FROM order_items JOIN shop_orders o ON o.id = order_id
    ) f
    JOIN products p ON p.id = product_id
    LEFT JOIN categories c ON c.id = p.category_id
    LEFT JOIN brands b ON b.id = p.brand_id
),
grid AS (
    SELECT unnest((SELECT list(date) FROM calendar)) AS date, * FROM (SELECT DISTINCT dimension, segment FROM demand)
)
SELECT g.date, g.dimension, g.segment, count(DISTINCT customer_id) AS dau,
       coalesce(sum(views), 0)::BIGINT AS views, count(DISTINCT order_id) AS orders,
       coalesce(count(DISTINCT order_id)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct,
       coalesce(sum(revenue), 0) AS revenue
FROM grid g
LEFT JOIN demand d ON d.date = g.date AND d.dimension = g.dimension AND d.segment IS NOT DISTINCT FROM g.segment
GROUP BY g.date, g.dimension, g.segment
