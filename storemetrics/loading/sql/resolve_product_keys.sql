-- The brand and category ids of each product line.
SELECT line_no, b.id AS brand_id, c.id AS category_id,
       CASE WHEN b.id IS NULL AND c.id IS NULL THEN 'both'
            WHEN b.id IS NULL THEN 'brand'
            WHEN c.id IS NULL THEN 'category' END AS unresolved
FROM product_feed LEFT JOIN brands b ON b.name = brand_name LEFT JOIN categories c ON c.name = category_name
