-- Over-long texts, overflowing prices and quantities that aren't positive.
WITH basket_items AS (
    SELECT DISTINCT basket_key, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM basket_feed
),
texts (table_name, row_key, column_name, found) AS (
    SELECT 'customer_feed', line_no::VARCHAR, unnest(['full_name', 'email', 'phone', 'city']),
           length(unnest([full_name, email, phone, city]))
    FROM customer_feed
    UNION ALL
    SELECT 'product_feed', line_no::VARCHAR, unnest(['brand_name', 'category_name']),
           length(unnest([brand_name, category_name]))
    FROM product_feed
)
SELECT table_name, row_key, 0 AS item_no, column_name, 'length' AS rule, found::DECIMAL(18, 4) AS found
FROM texts
WHERE found > if(column_name = 'phone', 20, 100)
UNION ALL
SELECT 'product_feed', line_no::VARCHAR, 0, 'raw_price', 'overflow', raw_price
FROM product_feed
WHERE abs(raw_price) >= 99999999.995
UNION ALL
SELECT 'basket_feed', basket_key, item_no, 'items.quantity', 'positive', item.quantity
FROM basket_items
WHERE item.quantity <= 0
