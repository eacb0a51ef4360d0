-- Revenue at current prices against what was paid, per week and brand.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
)
SELECT date_trunc('week', date)::DATE AS week_start, name AS brand, count(*) AS items,
       count(*) FILTER (price <> price_at_purchase) AS repriced_items, sum(revenue) AS reported_revenue,
       sum(quantity * price_at_purchase::DECIMAL(38, 2)) AS paid_revenue, reported_revenue - paid_revenue AS difference
FROM sales LEFT JOIN brands b ON b.id = brand_id
GROUP BY week_start, name
