-- The three sections of the report for the latest seven days.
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
weeks AS (
    SELECT max(date) AS end_date FROM activity HAVING count(*) > 0
),
calendar AS (
    SELECT end_date - unnest(range(7))::INT AS date FROM weeks
),
kpis AS (
    SELECT date, count(DISTINCT customer_id) AS dau,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(orders)::DOUBLE / nullif(sum(views), 0) * 100, 0) AS conversion_pct,
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE sales.date = calendar.date) AS revenue
    FROM calendar LEFT JOIN activity USING (date)
    GROUP BY date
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
),
sections AS (
    SELECT 'daily' AS section, date::VARCHAR AS label, row_number() OVER (ORDER BY date)::INT AS row_no,
           dau AS users, orders, revenue, NULL AS prev_wau, NULL AS trend, NULL AS revenue_text
    FROM kpis
    UNION ALL
    SELECT 'cities', city, row_number() OVER (ORDER BY sum(revenue) DESC, city)::INT,
           count(DISTINCT customer_id), NULL, sum(revenue), NULL, NULL, NULL
    FROM sales JOIN calendar USING (date) JOIN customers c ON c.id = customer_id
    GROUP BY city
    UNION ALL
    SELECT 'summary', 'total', 1, wau, NULL, total_revenue, prev_wau,
           CASE sign(change_pct) WHEN 1 THEN '↑' WHEN -1 THEN '↓' ELSE '→' END || printf(' %.1f%%', abs(change_pct)),
           format('{:,}', trunc(total_revenue)::HUGEINT) || right(total_revenue::VARCHAR, 3)
    FROM compared
)
SELECT (SELECT period FROM summaries) AS period, * FROM sections
