-- The brands, categories, products and customers that the feeds add.
WITH product_lines AS (
    SELECT *, brand_name || ' ' || category_name || ' ' || upper(model_word[1]) || lower(model_word[2:]) AS name,
           round(raw_price, 2) - if(raw_price % 0.02 = 0.005, 0.01, 0) AS half_even
    FROM product_feed
    WHERE length(brand_name) <= 100 AND length(category_name) <= 100 AND length(name) <= 150
      AND raw_price IS NOT NULL
),
customer_lines AS (
    SELECT * FROM customer_feed
    WHERE length(full_name) <= 100 AND length(email) <= 100 AND length(phone) <= 20 AND length(city) <= 100
),
added (table_name, line_no, label, price, last_id) AS (
    SELECT 'products', line_no, name, least(greatest(half_even, 1000), 150000)::DECIMAL(10, 2),
           (SELECT coalesce(max(id), 0) FROM (
               SELECT id FROM products
               UNION ALL SELECT product_id FROM product_views
               UNION ALL SELECT product_id FROM order_items
           ))
    FROM product_lines
    UNION ALL
    SELECT 'brands', min(line_no), brand_name, NULL, (SELECT coalesce(max(id), 0) FROM (
               SELECT id FROM brands
               UNION ALL SELECT brand_id FROM products
           ))
    FROM product_lines WHERE brand_name NOT IN (SELECT name FROM brands) GROUP BY brand_name
    UNION ALL
    SELECT 'categories', min(line_no), category_name, NULL, (SELECT coalesce(max(id), 0) FROM (
               SELECT id FROM categories
               UNION ALL SELECT category_id FROM products
           ))
    FROM product_lines WHERE category_name NOT IN (SELECT name FROM categories) GROUP BY category_name
    UNION ALL
    SELECT 'customers', min(line_no), email, NULL, (SELECT coalesce(max(id), 0) FROM (
               SELECT id FROM customers
               UNION ALL SELECT customer_id FROM product_views
               UNION ALL SELECT customer_id FROM shop_orders
           ))
    FROM customer_lines WHERE email NOT IN (SELECT email FROM customers) GROUP BY email
)
SELECT table_name, line_no, last_id + row_number() OVER (PARTITION BY table_name ORDER BY line_no) AS id, label, price
FROM added
