-- Null links, orphans and unused parents of the seven foreign keys.
WITH foreign_keys (n, table_name, column_name, parent_table) AS (
    VALUES (1, 'products', 'category_id', 'categories'),
           (2, 'products', 'brand_id', 'brands'),
           (3, 'product_views', 'customer_id', 'customers'),
           (4, 'product_views', 'product_id', 'products'),
           (5, 'shop_orders', 'customer_id', 'customers'),
           (6, 'order_items', 'order_id', 'shop_orders'),
           (7, 'order_items', 'product_id', 'products')
),
links (key_no, id) AS (
    SELECT 1, category_id FROM products
    UNION ALL SELECT 2, brand_id FROM products
    UNION ALL SELECT 3, customer_id FROM product_views
    UNION ALL SELECT 4, product_id FROM product_views
    UNION ALL SELECT 5, customer_id FROM shop_orders
    UNION ALL SELECT 6, order_id FROM order_items
    UNION ALL SELECT 7, product_id FROM order_items
),
parents (name, id) AS (
    SELECT 'categories', id FROM categories
    UNION ALL SELECT 'brands', id FROM brands
    UNION ALL SELECT 'customers', id FROM customers
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'shop_orders', id FROM shop_orders
)
SELECT *, orphan_rows = 0 AS passed
FROM (
    SELECT table_name, column_name, parent_table,
           count(key_no) AS row_count, count(key_no) - count(l.id) AS null_rows,
           count(l.id) - count(p.id) AS orphan_rows,
           (SELECT count(*) FROM parents WHERE name = parent_table) - count(DISTINCT p.id) AS unused_parents
    FROM foreign_keys
    LEFT JOIN links l ON key_no = n
    LEFT JOIN parents p ON p.name = parent_table AND p.id = l.id
    GROUP BY table_name, column_name, parent_table
)
