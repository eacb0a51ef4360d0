-- The five segments per day and dimension that most moved revenue, in the direction of the whole shop.
WITH sales AS (
    SELECT order_timestamp::DATE AS date, quantity * price::DECIMAL(38, 2) AS revenue,
           unnest(['city', 'category', 'brand', 'product']) AS dimension,
           unnest([city, c.name, b.name, p.id::VARCHAR]) AS segment
    FROM order_items JOIN shop_orders o ON o.id = order_id JOIN products p ON p.id = product_id
    LEFT JOIN customers u ON u.id = customer_id
    LEFT JOIN categories c ON c.id = category_id LEFT JOIN brands b ON b.id = brand_id
),
calendar AS (
    SELECT unnest(generate_series(min(date) + 7, max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT view_timestamp::DATE AS date FROM product_views UNION SELECT order_timestamp::DATE FROM shop_orders)
),
segments AS (
    SELECT c.date, dimension, segment, sum(if(s.date = c.date, revenue, 0)) AS revenue,
           sum(if(s.date = c.date, 0, revenue)) AS prev_revenue
    FROM calendar c JOIN sales s ON s.date IN (c.date, c.date - 7)
    GROUP BY c.date, dimension, segment
),
changes AS (
    SELECT *, revenue - prev_revenue AS change, sum(change) OVER (PARTITION BY date, dimension) AS shop_change
    FROM segments
)
SELECT date, dimension,
       row_number() OVER (PARTITION BY date, dimension ORDER BY abs(change) DESC, segment NULLS LAST) AS place,
       segment, revenue, prev_revenue, change, shop_change, change::DOUBLE / nullif(shop_change, 0)::DOUBLE AS share
FROM changes
WHERE if(shop_change < 0, change < 0, change > 0)
QUALIFY place <= 5
