-- The customers after each email's last valid line is merged in.
WITH customer_lines AS (
    SELECT * FROM customer_feed
    WHERE length(full_name) <= 100 AND length(email) <= 100 AND length(phone) <= 20 AND length(city) <= 100
),
latest AS (
    SELECT * FROM customer_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY email)
)
SELECT email,
       coalesce(c.id, (SELECT coalesce(max(id), 0) FROM (
               SELECT id FROM customers
               UNION ALL SELECT customer_id FROM product_views
               UNION ALL SELECT customer_id FROM shop_orders
           ))
                      + row_number() OVER (PARTITION BY c.id ORDER BY line_no)) AS id,
       coalesce(l.full_name, c.full_name) AS full_name, coalesce(l.phone, c.phone) AS phone,
       coalesce(l.city, c.city) AS city,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN l.full_name <> c.full_name OR l.phone <> c.phone OR l.city <> c.city THEN 'updated'
            ELSE 'kept' END AS action
FROM customers c FULL JOIN latest l USING (email)
