-- Each product's runs of sale days with the same most often paid price.
WITH days AS (
    SELECT product_id, order_timestamp::DATE AS date, price_at_purchase AS price, p.price AS listed
    FROM order_items JOIN shop_orders o ON o.id = order_id JOIN products p ON p.id = product_id
    GROUP BY product_id, date, price_at_purchase, p.price
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY count(*) DESC, price_at_purchase DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY date) AS run
    FROM days
)
SELECT product_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY product_id ORDER BY min(date)) AS valid_to,
       price, count(*)::INT AS sale_days, price = listed AS matches_catalog
FROM runs
GROUP BY product_id, price, listed, run
