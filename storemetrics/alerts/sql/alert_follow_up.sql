-- Every change of a loaded day's verdicts from one run date to the next.
WITH basket_items AS (
    SELECT DISTINCT basket_key, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM basket_feed
),
fed_baskets AS (
    SELECT DISTINCT *, order_timestamp IS NOT NULL
           AND (customer_id IS NULL OR customer_id IN (SELECT id FROM customers))
           AND basket_key NOT IN (
               SELECT basket_key FROM basket_items LEFT JOIN products ON id = item.product_id
               WHERE id IS NULL OR coalesce(item.quantity, 0) <= 0
           ) AS valid
    FROM basket_feed
),
fed_views AS (
    SELECT DISTINCT *, view_timestamp IS NOT NULL
           AND (customer_id IS NULL OR customer_id IN (SELECT id FROM customers))
           AND (product_id IS NULL OR product_id IN (SELECT id FROM products)) AS valid
    FROM view_feed
),
facts (customer_id, date, views, orders, revenue, load_date) AS (
    SELECT customer_id, view_timestamp::DATE, 1, 0, 0, '-infinity'::DATE FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1, 0, '-infinity'::DATE FROM shop_orders
    UNION ALL
    SELECT NULL, order_timestamp::DATE, 0, 0, quantity * price::DECIMAL(38, 2), '-infinity'::DATE
    FROM order_items JOIN shop_orders o ON o.id = order_id JOIN products p ON p.id = product_id
    UNION ALL
    SELECT customer_id, view_timestamp::DATE, 1, 0, 0, load_date FROM fed_views WHERE valid
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1, 0, load_date FROM fed_baskets WHERE valid
    UNION ALL
    SELECT NULL, order_timestamp::DATE, 0, 0, item.quantity * price::DECIMAL(38, 2), load_date
    FROM fed_baskets JOIN basket_items USING (basket_key) JOIN products ON id = item.product_id
    WHERE valid
),
calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT load_date FROM view_feed UNION SELECT load_date FROM basket_feed)
),
days AS (
    SELECT run.date AS run_date, c.date AS alert_date, count(DISTINCT customer_id) AS dau,
           coalesce(sum(orders)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct,
           coalesce(sum(orders), 0) AS order_count, coalesce(sum(revenue), 0)::VARCHAR::DOUBLE AS amount
    FROM calendar run JOIN calendar c ON c.date <= run.date
    LEFT JOIN facts f ON f.date = c.date AND load_date <= run.date
    GROUP BY run.date, c.date
),
verdicts AS (
    SELECT run_date, alert_date, unnest(['DAU', 'Conversion Rate', 'Orders', 'Revenue']) AS alert_type,
           unnest([dau, conversion_pct, order_count, amount]::DOUBLE[]) AS value,
           unnest([1250, 0.8, 60, 2500000]::DOUBLE[]) AS threshold
    FROM days
)
SELECT run_date, alert_date, alert_type, if(value < threshold, 'raised', 'cleared') AS event, value, threshold
FROM verdicts
QUALIFY (value < threshold) <> lag(value < threshold, 1, false) OVER (PARTITION BY alert_date, alert_type ORDER BY run_date)
