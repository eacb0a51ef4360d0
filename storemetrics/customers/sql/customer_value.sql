-- Each customer's activity, revenue and rank in their city.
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
totals AS (
    SELECT c.id AS customer_id, city, coalesce(sum(views), 0)::BIGINT AS views,
           coalesce(sum(orders), 0)::BIGINT AS orders, count(DISTINCT date)::INT AS active_days,
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE sales.customer_id = c.id) AS revenue,
           ((SELECT max(date) FROM activity) - max(date) FILTER (orders = 1))::INT AS days_since_order
    FROM customers c LEFT JOIN activity ON customer_id = c.id
    GROUP BY c.id, city
)
SELECT *, rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS rank_in_city FROM totals
