-- Rows and id range of each fact table per event day.
WITH facts (table_name, event_date, id) AS (
    SELECT 'product_views', view_timestamp::DATE, id FROM product_views
    UNION ALL
    SELECT 'shop_orders', order_timestamp::DATE, id FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_timestamp::DATE, i.id FROM order_items i LEFT JOIN shop_orders o ON o.id = order_id
)
SELECT table_name, event_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id FROM facts GROUP BY ALL
