-- Each customer's events, split at pauses of 30 minutes or more.
WITH activity AS (
    SELECT customer_id, view_timestamp AS time, 1 AS views, 0 AS orders, product_id FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp, 0, 1, NULL FROM shop_orders
),
pauses AS (
    SELECT *, time >= lag(time) OVER (PARTITION BY customer_id ORDER BY time) + INTERVAL 30 MINUTE AS paused
    FROM activity
    WHERE customer_id IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY time) AS visit FROM pauses
)
SELECT customer_id, min(time) AS session_start, max(time) AS session_end, sum(views)::BIGINT AS views,
       sum(orders)::BIGINT AS orders, count(DISTINCT product_id) AS products
FROM visits
GROUP BY customer_id, visit
