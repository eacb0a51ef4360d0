-- The stored rows that break each constraint other than the foreign keys.
WITH required (table_name, columns) AS (
    VALUES ('brands', ['id', 'name']),
           ('categories', ['id', 'name']),
           ('customers', ['id', 'full_name', 'email', 'phone', 'city']),
           ('products', ['id', 'name', 'price']),
           ('product_views', ['id', 'view_timestamp']),
           ('shop_orders', ['id', 'order_timestamp']),
           ('order_items', ['id', 'quantity', 'price_at_purchase'])
),
constraints AS (
    SELECT table_name, column_name, unnest([
        'not_null',
        if(column_name IN ('name', 'full_name', 'email', 'phone', 'city'), 'length', NULL),
        if(column_name = 'quantity', 'positive', NULL),
        if(column_name IN ('id', 'email') OR column_name = 'name' AND table_name <> 'products', 'unique', NULL)
    ]) AS rule
    FROM (SELECT table_name, unnest(columns) AS column_name FROM required)
),
cells AS (
    UNPIVOT (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT 'brands' AS table_name, 1 AS present, * FROM brands
            UNION ALL BY NAME SELECT 'categories' AS table_name, 1 AS present, * FROM categories
            UNION ALL BY NAME SELECT 'customers' AS table_name, 1 AS present, * FROM customers
            UNION ALL BY NAME SELECT 'products' AS table_name, 1 AS present, * FROM products
            UNION ALL BY NAME SELECT 'product_views' AS table_name, 1 AS present, * FROM product_views
            UNION ALL BY NAME SELECT 'shop_orders' AS table_name, 1 AS present, * FROM shop_orders
            UNION ALL BY NAME SELECT 'order_items' AS table_name, 1 AS present, * FROM order_items
        )
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS occurrences FROM cells
),
sizes AS (
    SELECT table_name, count(*) AS size FROM cells WHERE column_name = 'present' GROUP BY ALL
)
SELECT table_name, column_name, rule,
       CASE rule
           WHEN 'not_null' THEN coalesce(size, 0) - count(value)
           WHEN 'unique' THEN count(*) FILTER (occurrences > 1)
           WHEN 'positive' THEN count(*) FILTER (try_cast(value AS INT) <= 0)
           ELSE count(*) FILTER (length(value) > if(column_name = 'phone', 20, if(table_name = 'products', 150, 100)))
       END AS bad_rows,
       bad_rows = 0 AS passed
FROM constraints LEFT JOIN sizes USING (table_name) LEFT JOIN counted USING (table_name, column_name)
WHERE rule IS NOT NULL
GROUP BY table_name, column_name, rule, size
