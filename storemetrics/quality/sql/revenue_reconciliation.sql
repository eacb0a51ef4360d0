-- Per day, the orders and items that revenue or the cities leave out.
WITH lines AS (
    SELECT order_timestamp::DATE AS date, o.id, i.id AS item_id, c.id IS NULL AS cityless,
           quantity * price::DECIMAL(38, 2) AS revenue
    FROM shop_orders o
    LEFT JOIN order_items i ON order_id = o.id
    LEFT JOIN products p ON p.id = product_id
    LEFT JOIN customers c ON c.id = customer_id
)
SELECT date, count(DISTINCT id) AS orders, count(*) - count(item_id) AS itemless_orders,
       count(DISTINCT id) FILTER (cityless) AS cityless_orders, count(item_id) - count(revenue) AS unpriced_items,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(revenue) FILTER (NOT cityless), 0) AS city_revenue,
       coalesce(sum(revenue) FILTER (cityless), 0) AS cityless_revenue
FROM lines
GROUP BY date
