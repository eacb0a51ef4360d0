-- Views per clock hour and category.
SELECT date_trunc('hour', view_timestamp) AS hour_start, c.name AS category, count(*) AS views,
       count(*) - count(customer_id) AS anonymous_views
FROM product_views JOIN products p ON p.id = product_id LEFT JOIN categories c ON c.id = category_id
GROUP BY ALL
