WITH RECURSIVE accounts AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), contacts AS (
    SELECT customer_id, address AS contact FROM accounts
    WHERE regexp_full_match(address, '[^@]+@[^@]+')
    UNION
    SELECT customer_id, digits FROM accounts WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), links AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS other_id FROM contacts
), edges AS (
    SELECT customer_id, other_id FROM links UNION SELECT other_id, customer_id FROM links
), reached (origin_id, customer_id) AS (
    SELECT customer_id, customer_id
    FROM accounts
    WHERE customer_id NOT IN (SELECT customer_id FROM edges WHERE other_id < customer_id)
    UNION
    SELECT origin_id, other_id FROM reached JOIN edges USING (customer_id)
    WHERE other_id > origin_id
)
SELECT customer_id, min(origin_id) AS group_id,
       count(*) OVER (PARTITION BY min(origin_id)) AS group_size
FROM reached
GROUP BY customer_id
