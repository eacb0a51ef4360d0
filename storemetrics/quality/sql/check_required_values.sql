-- Every required value that is null in the feeds.
WITH basket_items AS (
    SELECT DISTINCT basket_key, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM basket_feed
),
cells (table_name, row_key, item_no, column_name, missing) AS (
    SELECT 'customer_feed', line_no::VARCHAR, 0, unnest(['full_name', 'email', 'phone', 'city']),
           unnest([full_name, email, phone, city]) IS NULL
    FROM customer_feed
    UNION
    SELECT 'product_feed', line_no::VARCHAR, 0, unnest(['brand_name', 'category_name', 'model_word', 'raw_price']),
           unnest([brand_name, category_name, model_word, raw_price::VARCHAR]) IS NULL
    FROM product_feed
    UNION SELECT 'view_feed', view_key::VARCHAR, 0, 'view_timestamp', view_timestamp IS NULL FROM view_feed
    UNION SELECT 'basket_feed', basket_key, 0, 'order_timestamp', order_timestamp IS NULL FROM basket_feed
    UNION SELECT 'basket_feed', basket_key, item_no, 'items.product_id', item.product_id IS NULL FROM basket_items
    UNION SELECT 'basket_feed', basket_key, item_no, 'items.quantity', item.quantity IS NULL FROM basket_items
)
SELECT table_name, row_key, item_no, column_name, 'not_null' AS rule FROM cells WHERE missing
