-- Orders per hundred views for each day, week and month.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity
)
SELECT grain, date_trunc(grain, date)::DATE AS period_start, sum(views)::BIGINT AS views,
       sum(orders)::BIGINT AS orders, coalesce(sum(orders)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct
FROM periods
GROUP BY ALL
