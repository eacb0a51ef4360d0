-- The catalogue ranked by revenue, with shares and running shares.
WITH sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
takings AS (
    SELECT p.id AS product_id, coalesce(sum(revenue), 0) AS revenue
    FROM products p LEFT JOIN sales ON product_id = p.id
    GROUP BY p.id
)
SELECT product_id, row_number() OVER ranking AS place, revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS share,
       sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS running_share
FROM takings
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
