-- Each week's first-time customers, followed through the later weeks.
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
cohorts AS (
    SELECT first_week AS cohort_week, count(DISTINCT customer_id) AS cohort_size FROM customer_weeks GROUP BY ALL
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(customer_id) AS active_users, coalesce(sum(ordered), 0)::BIGINT AS buyers,
       count(customer_id) / cohort_size AS retention
FROM cohorts
JOIN weeks ON week_start >= cohort_week
LEFT JOIN customer_weeks ON first_week = cohort_week AND week = week_start
GROUP BY cohort_week, week_start, cohort_size
