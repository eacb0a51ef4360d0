-- Each week's new, retained, returned and lapsed customers.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
),
weeks AS (
    SELECT DISTINCT date_trunc('week', date)::DATE AS week_start FROM calendar
),
customer_weeks AS (
    SELECT customer_id, date_trunc('week', date)::DATE AS week, max(orders) AS ordered,
           min(week) OVER (PARTITION BY customer_id) AS first_week
    FROM activity
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, week
),
presence AS (
    SELECT week_start, customer_id, first_week, bool_or(week = week_start) AS now, bool_or(week < week_start) AS before
    FROM weeks LEFT JOIN customer_weeks ON week BETWEEN week_start - 7 AND week_start
    GROUP BY ALL
)
SELECT week_start, count(*) FILTER (now) AS wau,
       count(*) FILTER (first_week = week_start) AS new_users,
       count(*) FILTER (now AND before) AS retained_users,
       count(*) FILTER (now AND NOT before AND first_week < week_start) AS returned_users,
       count(*) FILTER (before AND NOT now) AS lapsed_users
FROM presence
GROUP BY week_start
