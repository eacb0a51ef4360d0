-- The rows that the feeds give each fact table and the quarantine, per day.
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
written (table_name, date) AS (
    SELECT 'product_views', view_timestamp::DATE FROM fed_views WHERE valid
    UNION ALL SELECT 'shop_orders', order_timestamp::DATE FROM fed_baskets WHERE valid
    UNION ALL SELECT 'order_items', order_timestamp::DATE
              FROM fed_baskets JOIN basket_items USING (basket_key) WHERE valid
    UNION ALL SELECT 'quarantine', load_date FROM fed_views WHERE NOT valid
    UNION ALL SELECT 'quarantine', load_date FROM fed_baskets WHERE NOT valid
)
SELECT table_name, date, count(*) AS row_count FROM written GROUP BY ALL
