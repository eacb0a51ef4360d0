-- Distinct customers of the 1 and 7 days ending on each day.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
)
SELECT c.date, count(DISTINCT customer_id) FILTER (a.date = c.date) AS dau, count(DISTINCT customer_id) AS wau
FROM calendar c
LEFT JOIN (SELECT DISTINCT customer_id, date FROM activity) a ON a.date BETWEEN c.date - 6 AND c.date
GROUP BY c.date
