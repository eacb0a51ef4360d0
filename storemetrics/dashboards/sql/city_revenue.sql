-- Revenue of each city per day, week and month.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sales
)
SELECT grain, date_trunc(grain, date)::DATE AS period_start, city, sum(revenue) AS revenue
FROM periods JOIN customers c ON c.id = customer_id
GROUP BY ALL
