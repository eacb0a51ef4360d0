-- The items of the feed's valid baskets with their new order and item ids.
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
lines AS (
    SELECT *, row_number() OVER (ORDER BY load_date, basket_key, item_no) AS line
    FROM fed_baskets LEFT JOIN basket_items USING (basket_key)
)
SELECT basket_key, coalesce(item_no, 0) AS item_no,
       (SELECT coalesce(max(id), 0) FROM (SELECT id FROM shop_orders UNION SELECT order_id FROM order_items))
           + min(line) OVER (PARTITION BY basket_key) AS order_id,
       if(item_no > 0, (SELECT coalesce(max(id), 0) FROM order_items) + line, NULL) AS item_id,
       customer_id, order_timestamp, item.product_id, item.quantity, price AS price_at_purchase
FROM lines LEFT JOIN products ON id = item.product_id
WHERE valid
