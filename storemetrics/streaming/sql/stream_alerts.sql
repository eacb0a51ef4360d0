-- The breaches of the built-in floors on each closed day.
WITH fed_views AS (
    SELECT DISTINCT * FROM view_feed WHERE view_timestamp::DATE >= load_date
),
fed_baskets AS (
    SELECT DISTINCT * FROM basket_feed WHERE order_timestamp::DATE >= load_date
),
activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM fed_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM fed_baskets
),
sales AS (
    SELECT date, item.quantity * price::DECIMAL(38, 2) AS revenue
    FROM (SELECT order_timestamp::DATE AS date, unnest(items) AS item FROM fed_baskets)
    JOIN products ON id = item.product_id
    WHERE item.quantity > 0
),
calendar AS (
    SELECT unnest(range(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT load_date FROM view_feed UNION SELECT load_date FROM basket_feed)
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
floors (alert_type, metric, threshold) AS (
    VALUES ('DAU', 'dau', 1250::DOUBLE), ('Conversion Rate', 'conversion_pct', 0.8),
           ('Orders', 'orders', 60), ('Revenue', 'revenue', 2500000)
)
SELECT alert_date, alert_type, value, threshold FROM figures JOIN floors USING (metric) WHERE value < threshold
