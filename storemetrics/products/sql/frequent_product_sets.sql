-- The sets of two to four products in at least five baskets, by brute force.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM products)
),
subsets (order_id, ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM subsets JOIN members USING (order_id)
    WHERE len(ids) < 4 AND product_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS orders
FROM subsets
WHERE len(ids) >= 2
GROUP BY ids
HAVING count(*) >= 5
