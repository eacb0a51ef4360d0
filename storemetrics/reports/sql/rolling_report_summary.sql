-- The report's summary for the week ending on every day.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
sales AS (
    SELECT i.*, o.customer_id, o.order_timestamp::DATE AS date, p.category_id, p.brand_id, p.price,
           p.price::DECIMAL(38, 2) * i.quantity AS revenue
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
),
weeks AS (
    SELECT date AS end_date FROM calendar
),
summaries AS (
    SELECT (end_date - 6) || '_to_' || end_date AS period, end_date - 6 AS start_date, end_date,
           (SELECT count(DISTINCT customer_id) FROM activity WHERE date BETWEEN end_date - 6 AND end_date) AS wau,
           (SELECT count(DISTINCT customer_id) FROM activity
            WHERE date BETWEEN end_date - 13 AND end_date - 7) AS prev_wau,
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE date BETWEEN end_date - 6 AND end_date) AS total_revenue
    FROM weeks
),
compared AS (
    SELECT *, coalesce((wau - prev_wau)::DOUBLE / nullif(prev_wau, 0) * 100, 0) AS change_pct FROM summaries
)
SELECT start_date, end_date, wau, prev_wau, change_pct,
       CASE sign(change_pct) WHEN 1 THEN '↑' WHEN -1 THEN '↓' ELSE '→' END || printf(' %.1f%%', abs(change_pct))
           AS trend,
       total_revenue, format('{:,}', trunc(total_revenue)::HUGEINT) || right(total_revenue::VARCHAR, 3) AS revenue_text
FROM compared
