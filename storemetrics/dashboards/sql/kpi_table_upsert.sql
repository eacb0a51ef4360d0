-- Daily KPIs recomputed in full over the stored facts and both feeds.
WITH fed_views AS (
    SELECT DISTINCT * FROM view_feed WHERE view_timestamp IS NOT NULL
),
fed_baskets AS (
    SELECT DISTINCT * FROM basket_feed WHERE order_timestamp IS NOT NULL
),
activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders, false AS fed FROM product_views
    UNION ALL SELECT customer_id, order_timestamp::DATE, 0, 1, false FROM shop_orders
    UNION ALL SELECT customer_id, view_timestamp::DATE, 1, 0, true FROM fed_views
    UNION ALL SELECT customer_id, order_timestamp::DATE, 0, 1, true FROM fed_baskets
),
sales AS (
    SELECT date, item.quantity * price::DECIMAL(38, 2) AS revenue
    FROM (SELECT order_timestamp::DATE AS date, unnest(items) AS item FROM fed_baskets)
    JOIN products ON id = item.product_id
    WHERE item.quantity > 0
    UNION ALL
    SELECT order_timestamp::DATE, quantity * price::DECIMAL(38, 2)
    FROM order_items JOIN shop_orders o ON o.id = order_id JOIN products p ON p.id = product_id
    WHERE quantity > 0
),
calendar AS (
    SELECT date, CASE WHEN bool_and(fed) THEN 'inserted' WHEN bool_or(fed) THEN 'restated' ELSE 'kept' END AS action
    FROM activity
    GROUP BY date
),
kpis AS (
    SELECT date, count(DISTINCT customer_id) AS dau,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(orders)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct,
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE sales.date = calendar.date) AS revenue
    FROM calendar LEFT JOIN activity USING (date)
    GROUP BY date
)
SELECT * FROM kpis JOIN calendar USING (date)
