-- Each batch's size and verdict, and the size of the fact tables after it.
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
batches AS (
    SELECT load_date, sum(views)::BIGINT AS views, sum(orders)::BIGINT AS orders, sum(items)::BIGINT AS items,
           count(*) FILTER (NOT valid) AS bad_rows, bool_and(valid) AS committed
    FROM (
        SELECT load_date, 1 AS views, 0 AS orders, 0 AS items, valid FROM fed_views
        UNION ALL
        SELECT load_date, 0, 1, coalesce(len(items), 0), valid FROM fed_baskets
    )
    GROUP BY load_date
)
SELECT *,
       (SELECT count(*) FROM product_views) + sum(if(committed, views, 0)) OVER so_far::BIGINT AS stored_views,
       (SELECT count(*) FROM shop_orders) + sum(if(committed, orders, 0)) OVER so_far::BIGINT AS stored_orders,
       (SELECT count(*) FROM order_items) + sum(if(committed, items, 0)) OVER so_far::BIGINT AS stored_items
FROM batches
WINDOW so_far AS (ORDER BY load_date)
