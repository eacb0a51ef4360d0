-- Every customer or product id in the feeds that isn't stored.
WITH basket_items AS (
    SELECT DISTINCT basket_key, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM basket_feed
),
cells (table_name, row_key, item_no, column_name, missing_id) AS (
    SELECT 'view_feed', view_key::VARCHAR, 0, 'customer_id', customer_id FROM view_feed
    UNION SELECT 'view_feed', view_key::VARCHAR, 0, 'product_id', product_id FROM view_feed
    UNION SELECT 'basket_feed', basket_key, 0, 'customer_id', customer_id FROM basket_feed
    UNION SELECT 'basket_feed', basket_key, item_no, 'items.product_id', item.product_id FROM basket_items
)
SELECT *, 'foreign_key' AS rule
FROM cells
WHERE missing_id IS NOT NULL
  AND if(column_name = 'customer_id', missing_id NOT IN (SELECT id FROM customers),
         missing_id NOT IN (SELECT id FROM products))
