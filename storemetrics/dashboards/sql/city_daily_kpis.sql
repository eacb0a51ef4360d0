-- The KPIs of every city on every day.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
),
city_days AS (
    SELECT date, city, count(DISTINCT customer_id) AS dau,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(orders), 0)::BIGINT AS orders
    FROM (SELECT unnest((SELECT list(date) FROM calendar)) AS date, city FROM (SELECT DISTINCT city FROM customers))
    LEFT JOIN (SELECT * FROM activity JOIN customers ON id = customer_id) USING (date, city)
    GROUP BY date, city
),
takings AS (
    SELECT date, city, sum(revenue) AS revenue FROM sales JOIN customers c ON c.id = customer_id GROUP BY ALL
)
SELECT date, city, dau, views, orders, coalesce(orders::DOUBLE / nullif(views, 0) * 100, 0) AS conversion_pct,
       coalesce(revenue, 0) AS revenue
FROM city_days LEFT JOIN takings USING (date, city)
