-- Each ordered item with the buyer's earlier views of its product.
SELECT i.id AS item_id, order_id, o.customer_id, i.product_id, count(v.id) AS earlier_views,
       first(v.id ORDER BY view_timestamp DESC, v.id DESC) AS view_id,
       min(epoch_us(order_timestamp) - epoch_us(view_timestamp)) // 1000000 AS seconds_before
FROM order_items i
JOIN shop_orders o ON o.id = order_id
LEFT JOIN product_views v
    ON v.customer_id = o.customer_id AND v.product_id = i.product_id AND view_timestamp <= order_timestamp
GROUP BY ALL
