-- Orders whose customer, time and items equal those of a lower id.
WITH contents AS (
    SELECT o.id, customer_id, order_timestamp, count(i.id) AS items,
           list_sort(list(concat(product_id, '*', quantity))) AS content,
           coalesce(sum(quantity * price::DECIMAL(38, 2)), 0) AS revenue
    FROM shop_orders o LEFT JOIN order_items i ON order_id = o.id LEFT JOIN products p ON p.id = product_id
    GROUP BY ALL
)
SELECT id AS order_id, min(id) OVER (PARTITION BY customer_id, order_timestamp, content) AS original_id,
       order_timestamp::DATE AS date, items, revenue AS excess_revenue
FROM contents
QUALIFY id > original_id
