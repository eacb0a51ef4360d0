-- Each rule's runs of consecutive breached days.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
),
kpis AS (
    SELECT date, count(DISTINCT customer_id) AS dau,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(orders)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct,
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE sales.date = calendar.date) AS revenue
    FROM calendar LEFT JOIN activity USING (date)
    GROUP BY date
),
figures AS (
    SELECT date AS alert_date, unnest(['dau', 'conversion_pct', 'orders', 'revenue']) AS metric,
           unnest([dau::DOUBLE, conversion_pct, orders::DOUBLE, revenue::VARCHAR::DOUBLE]) AS value
    FROM kpis
),
runs AS (
    SELECT *, alert_date - row_number() OVER (PARTITION BY rule_no ORDER BY alert_date)::INT AS run
    FROM figures JOIN alert_rules USING (metric)
    WHERE value < threshold::VARCHAR::DOUBLE
)
SELECT rule_no, min(alert_date) AS start_date, max(alert_date) AS end_date, count(*)::INT AS days,
       min(value) AS lowest_value, end_date = (SELECT max(date) FROM calendar) AS ongoing
FROM runs
GROUP BY rule_no, run
