-- Feed keys and emails that would break a unique constraint.
WITH cells (table_name, column_name, value, stored_id) AS (
    SELECT 'customer_feed', 'email', email, id FROM customer_feed LEFT JOIN customers USING (email)
    UNION ALL SELECT 'view_feed', 'view_key', view_key::VARCHAR, NULL FROM view_feed
    UNION ALL SELECT 'basket_feed', 'basket_key', basket_key, NULL FROM basket_feed
)
SELECT table_name, column_name, value, count(*) AS occurrences, stored_id
FROM cells
WHERE value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1 OR stored_id IS NOT NULL
