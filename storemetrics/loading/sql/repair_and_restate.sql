-- The days that hold copies of views or orders, with their figures with and without the copies.
WITH orders AS (
    SELECT o.id, customer_id, order_timestamp, count(i.id) AS items,
           list_sort(list(concat(product_id, '*', quantity))) AS content,
           coalesce(sum(quantity * price::DECIMAL(38, 2)), 0) AS amount
    FROM shop_orders o LEFT JOIN order_items i ON order_id = o.id LEFT JOIN products p ON p.id = product_id
    GROUP BY ALL
),
facts (date, customer_id, is_order, items, amount, stays) AS (
    SELECT view_timestamp::DATE, customer_id, false, 0, 0,
           id = min(id) OVER (PARTITION BY customer_id, product_id, view_timestamp)
    FROM product_views
    UNION ALL
    SELECT order_timestamp::DATE, customer_id, true, items, amount,
           id = min(id) OVER (PARTITION BY customer_id, order_timestamp, content)
    FROM orders
),
figures AS (
    SELECT date, repaired, count(DISTINCT customer_id) AS dau, count_if(is_order)::BIGINT AS orders,
           count_if(NOT is_order)::BIGINT AS views, sum(items)::BIGINT AS lines, sum(amount) AS revenue,
           coalesce(orders::DOUBLE / nullif(views, 0) * 100, 0) AS conversion_pct,
           (dau < 1250)::INT + (orders < 60)::INT + (conversion_pct < 0.8)::INT + (revenue < 2500000)::INT AS alerts
    FROM (SELECT *, false AS repaired FROM facts UNION ALL SELECT *, true FROM facts WHERE stays)
    GROUP BY date, repaired
)
SELECT date, b.views - a.views AS removed_views, b.orders - a.orders AS removed_orders,
       b.lines - a.lines AS removed_items, a.dau, a.orders, a.conversion_pct, a.revenue,
       b.revenue - a.revenue AS removed_revenue, b.alerts AS alerts_before, a.alerts AS alerts_after
FROM figures a JOIN figures b USING (date)
WHERE a.repaired AND NOT b.repaired AND b.views + b.orders > a.views + a.orders
