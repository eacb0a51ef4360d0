-- Each day's and each closed week's figures, from the facts delivered by then.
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
    SELECT c.date, count(DISTINCT customer_id) AS dau, coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(orders)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct,
           coalesce(sum(revenue), 0) AS revenue
    FROM calendar c LEFT JOIN facts f ON f.date = c.date AND load_date <= c.date
    GROUP BY c.date
),
weeks AS (
    SELECT c.date, (c.date - 6) || '_to_' || c.date AS period, count(DISTINCT customer_id) AS wau,
           coalesce(sum(revenue), 0) AS week_revenue
    FROM calendar c LEFT JOIN facts f ON f.date BETWEEN c.date - 6 AND c.date AND load_date <= c.date
    WHERE isodow(c.date) = 7
    GROUP BY c.date
)
SELECT days.*,
       (dau < 1250)::INT + (orders < 60)::INT + (conversion_pct < 0.8)::INT + (revenue < 2500000)::INT AS alerts,
       period, wau, week_revenue
FROM days LEFT JOIN weeks USING (date)
