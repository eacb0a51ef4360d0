-- Orders and revenue per day, week and month.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain FROM shop_orders
)
SELECT grain, date_trunc(grain, order_timestamp)::DATE AS period_start,
       count(DISTINCT periods.id) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM periods LEFT JOIN sales ON order_id = periods.id
GROUP BY ALL
