-- Deliveries and distinct facts per feed, batch and days late.
WITH delivered (feed, load_date, day, row_key) AS (
    SELECT 'view_feed', load_date, view_timestamp::DATE, view_key::VARCHAR FROM view_feed
    UNION ALL
    SELECT 'basket_feed', load_date, order_timestamp::DATE, basket_key FROM basket_feed
)
SELECT feed, load_date, (load_date - day)::INT AS days_late, count(*) AS deliveries,
       count(DISTINCT row_key) AS facts, facts / sum(facts) OVER (PARTITION BY feed, load_date) AS share
FROM delivered
GROUP BY feed, load_date, days_late
