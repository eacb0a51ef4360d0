-- The feed's valid views with their new ids.
WITH fed_views AS (
    SELECT DISTINCT *, view_timestamp IS NOT NULL
           AND (customer_id IS NULL OR customer_id IN (SELECT id FROM customers))
           AND (product_id IS NULL OR product_id IN (SELECT id FROM products)) AS valid
    FROM view_feed
)
SELECT view_key,
       (SELECT coalesce(max(id), 0) FROM product_views) + row_number() OVER (ORDER BY load_date, view_key) AS id,
       customer_id, product_id, view_timestamp, view_timestamp::DATE AS event_date
FROM fed_views
QUALIFY valid
