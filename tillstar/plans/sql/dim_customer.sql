-- The customer dimension after all batches, without its surrogate key.
WITH offered AS (
    SELECT c.customer_id, first_name, last_name, email, phone, date_joined AS join_date,
           address_id AS default_address_id, city AS default_city, state AS default_state,
           country AS default_country, postal_code AS default_postal_code, c.batch_no
    FROM raw_customers c
    LEFT JOIN raw_addresses a
        ON a.batch_no = c.batch_no AND a.customer_id = c.customer_id AND is_default
    QUALIFY row_number() OVER (
        PARTITION BY c.batch_no, c.customer_id
        ORDER BY first_name, last_name, email, phone, date_joined,
                 address_id, line1, line2, city, state, postal_code, country
    ) = 1
)
SELECT *
FROM offered
QUALIFY customer_id IS NULL OR batch_no = min(batch_no) OVER (PARTITION BY customer_id)
