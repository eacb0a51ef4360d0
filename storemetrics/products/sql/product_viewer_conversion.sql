-- The share of each product's viewers who ordered it within 168 hours of a view.
WITH viewers AS (
    SELECT v.product_id, v.customer_id, bool_or(EXISTS (
        SELECT 1 FROM order_items i JOIN shop_orders o ON o.id = order_id
        WHERE i.product_id = v.product_id AND o.customer_id = v.customer_id
          AND order_timestamp >= view_timestamp AND order_timestamp < view_timestamp + INTERVAL 168 HOUR
    )) AS ordered
    FROM product_views v
    WHERE v.customer_id IS NOT NULL
    GROUP BY v.product_id, v.customer_id
)
SELECT id AS product_id, count(customer_id) AS viewers, count(*) FILTER (ordered) AS converted,
       coalesce(converted::DOUBLE / nullif(count(customer_id), 0) * 100, 0) AS conversion_pct
FROM products LEFT JOIN viewers ON product_id = id
GROUP BY id
