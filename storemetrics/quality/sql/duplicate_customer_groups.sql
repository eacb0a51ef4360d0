-- Accounts connected by equal emails or phones.
WITH RECURSIVE contacts AS (
    SELECT id, 'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM customers
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM customers WHERE regexp_matches(phone, '[1-9]')
),
stars AS (
    SELECT id, min(id) OVER (PARTITION BY contact) AS other FROM contacts
),
links AS (
    SELECT id, other FROM stars WHERE id <> other UNION SELECT other, id FROM stars WHERE id <> other
),
reached (id, source) AS (
    SELECT id, id FROM customers
    UNION
    SELECT other, source FROM reached JOIN links USING (id) WHERE source < other
)
SELECT id AS customer_id, min(source) AS group_id, count(*) OVER (PARTITION BY min(source)) AS group_size
FROM reached
GROUP BY id
