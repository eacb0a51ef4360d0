-- Days on which a city is far from the mean of the same weekday over four weeks.
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS date, 1 AS views, 0 AS orders FROM product_views
    UNION ALL
    SELECT customer_id, order_timestamp::DATE, 0, 1 FROM shop_orders
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
),
city_days AS (
    SELECT date, city, count(DISTINCT customer_id) AS dau,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(orders), 0)::BIGINT AS orders
    FROM (SELECT unnest((SELECT list(date) FROM calendar)) AS date, city FROM (SELECT DISTINCT city FROM customers))
    LEFT JOIN (SELECT * FROM activity JOIN customers ON id = customer_id) USING (date, city)
    GROUP BY date, city
),
series AS (
    SELECT date, city, unnest(['dau', 'orders']) AS metric, unnest([dau, orders]) AS value FROM city_days
)
SELECT s.date, s.city, s.metric, s.value, avg(e.value) AS baseline,
       if(s.value < baseline, 'drop', 'spike') AS direction
FROM series s JOIN series e ON e.city = s.city AND e.metric = s.metric AND s.date - e.date IN (7, 14, 21, 28)
GROUP BY s.date, s.city, s.metric, s.value
HAVING count(*) = 4 AND baseline >= 5 AND (s.value < baseline * 0.5 OR s.value > baseline * 1.5)
