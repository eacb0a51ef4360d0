-- Buyers, revenue, share and rank of each city in every week.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
cities AS (
    SELECT date_trunc('week', date)::DATE AS week_start, city,
           count(DISTINCT customer_id) AS active_users, sum(revenue) AS revenue
    FROM sales JOIN customers c ON c.id = customer_id
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY week_start), 0) AS revenue_share,
       row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, city)::INT AS city_rank
FROM cities
