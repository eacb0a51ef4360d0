-- One view per customer, product and time.
SELECT min(id) AS id, customer_id, product_id, view_timestamp, count(*) AS copies
FROM product_views
GROUP BY ALL
